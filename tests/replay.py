"""Brute-force, run-by-run upsert in plain Python: the sequential definition
that the single-pass Spark fold must reproduce."""

from __future__ import annotations

from collections import Counter, defaultdict

MEASURES = ("trading_volume", "volume_weighted_average_price", "open_price", "close_price",
            "highest_price", "lowest_price", "number_of_transactions")


def replay(target: list[dict], runs: dict, key=("exchange_symbol", "event_date")):
    """Apply ``runs`` ({run: [row dicts]}) to ``target`` in ascending run order.

    Returns the final rows and a list of per-run count dicts.
    """
    def k(r):
        return tuple(r[c] for c in key)

    def complete(r):
        return all(r[c] is not None for c in key)

    rows = [dict(r) for r in target]
    audit = []
    for run in sorted(runs):
        staged = runs[run]
        cnt = Counter(k(r) for r in staged if complete(r))
        first = {}
        for r in staged:
            if complete(r) and cnt[k(r)] == 1:
                first[k(r)] = r
        by_key = defaultdict(list)
        for t in rows:
            if complete(t):
                by_key[k(t)].append(t)
        updated = 0
        for kk, s in first.items():
            for t in by_key.get(kk, []):
                for m in MEASURES:
                    t[m] = s[m]
                updated += 1
        appended, rejected, matched = [], 0, 0
        for r in staged:
            if not complete(r) or k(r) not in by_key:
                appended.append(dict(r))
            elif cnt[k(r)] > 1:
                rejected += 1
            else:
                matched += 1
        audit.append(dict(run_date=run, batch_rows=len(staged), inserted=len(appended),
                          updated=updated, kept=len(rows) - updated, rejected=rejected,
                          matched=matched))
        rows.extend(appended)
    return rows, audit
