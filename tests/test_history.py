"""Row versions against a plain loop over each row's events."""

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest

from cdc_oracle import events, load
from tidemark.plans import cdc_jobs

COLUMNS = ("topic", "pk", "version", "valid_from", "valid_to", "events", "changed_columns")


def time(ms):
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)


def image(after):
    out = {k: v for k, v in after.items() if v is not None and not k.startswith("AB_")}
    return {"AP_" + k[3:]: v for k, v in after.items() if v is not None and k.startswith("AB_")} | out


def versions(steps):
    """``steps``: (order, image or None for a delete) of one row."""
    out, now = [], None
    for order, new in sorted(steps, key=lambda s: s[0]):
        if new is None:
            if now is not None:
                out[-1][1] = order[0]
            now = None
        elif new == now:
            out[-1][2] += 1
        else:
            changed = None if now is None else sorted(k for k in new.keys() | now.keys() if new.get(k) != now.get(k))
            if now is not None:
                out[-1][1] = order[0]
            out.append([order[0], None, 1, changed])
            now = new
    return out


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_equals_a_loop_over_events(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    rows = defaultdict(dict)
    for e in events(load(data_dir)):
        if e["op"] == "d" or e["after"] is not None:
            ts = json.loads(e["value_raw"])["payload"]["ts_ms"]
            rows[e["topic"], e["pk"]][e["partition"], e["offset"]] = (
                (ts, e["offset"], e["partition"]), None if e["op"] == "d" else image(e["after"]))
    want = Counter((*key, n, time(a), b and time(b), count, changed and tuple(changed))
                   for key, steps in rows.items() for n, (a, b, count, changed) in enumerate(versions(steps.values()), 1))
    got = Counter((*(r[c] for c in COLUMNS[:-1]), r["changed_columns"] and tuple(r["changed_columns"]))
                  for r in cdc_jobs.row_version_history(spark, data_dir).collect())
    assert got == want and max(want.values()) == 1
