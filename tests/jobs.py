"""Every job of the library by name, as the tests run them."""

from marketbars.jobs import all_jobs

JOBS = all_jobs()
