"""Jobs over the landed tables: each public function takes (spark, folder) and
returns the job's result DataFrame; optional keyword arguments carry the run
date, load time and output locations."""
