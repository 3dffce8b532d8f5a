"""A plain-Python reading of the change log, used as an independent oracle in tests."""

import base64
import json
from decimal import Decimal

import pyarrow.parquet as pq

SQLSERVER_KEYS = {"Holder": "HolderId", "PrivateClient": "HolderId", "Claims": "ClaimId", "Risks": "RiskId"}
ORACLE_KEYS = {"HOLDER": "HOLDER_CONTEXT", "PRIVATE_CLIENT": "HOLDER_CONTEXT", "CLAIM": "CLAIM_ID"}


def b64_int(text):
    return int.from_bytes(base64.b64decode(text, validate=True), "big", signed=True)


def key_field(system, topic):
    table = topic.split(".")[-1]
    if system == "SQLSERVER":
        return SQLSERVER_KEYS.get(table, table + "Id")
    return ORACLE_KEYS.get(table, "POLICY_RECORD_ID")


def load(dir_):
    return pq.read_table(f"{dir_}/cdc_log.parquet").to_pylist()


def events(rows):
    out = []
    for r in rows:
        if r["value_raw"] is None:
            continue
        try:
            env = json.loads(r["value_raw"].decode("utf-8"))
        except ValueError:
            continue
        p = (env or {}).get("payload") or {}
        if p.get("op") not in ("r", "c", "u", "d"):
            continue
        k = key_field(r["source_system"], r["topic"])
        raw = None
        for img in (p.get("after"), p.get("before")):
            if img and img.get(k) is not None:
                raw = img[k]
                break
        if raw is None and r["key_raw"] is not None:
            kj = json.loads(r["key_raw"].decode("utf-8"))
            raw = kj.get(k)
            if raw is None and isinstance(kj.get("payload"), dict):
                raw = kj["payload"].get(k)
        if raw is None:
            continue
        if r["source_system"] == "ORACLE" and k != "HOLDER_CONTEXT":
            pk = str(b64_int(raw))
        else:
            pk = str(raw)
        out.append(dict(r, op=p["op"], pk=pk, after=p.get("after")))
    return out


def latest(evs):
    best = {}
    for e in evs:
        key = (e["source_system"], e["topic"], e["pk"])
        if key not in best or (e["offset"], e["partition"]) > (best[key]["offset"], best[key]["partition"]):
            best[key] = e
    return {k: v for k, v in best.items() if v["op"] != "d"}


def decimal4(text):
    return None if text is None else Decimal(b64_int(text)).scaleb(-4)
