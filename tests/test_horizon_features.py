"""Horizon features against a brute-force computation over the same ledger rows in pandas,
on the smallest data set and on the odd rows."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pandas as pd
import pytest

from walletlake.operators import features as ops
from walletlake.operators import ledger as ledger_ops
from walletlake.plans import features
from walletlake.plans.common import AS_OF, rate_book, tables


def _brute(ledger: pd.DataFrame, users: pd.DataFrame, as_of: dt.datetime) -> dict:
    cut = pd.Timestamp(as_of.replace(tzinfo=None))
    rows = ledger[(~ledger["is_original_transfer_reversed"].fillna(False).astype(bool))
                  & (ledger["hlo_updated_at"] < cut)]
    out = {}
    for uid, signup in zip(users["id"], users["created_at"]):
        mine = rows[rows["main_party_user_id"] == uid]
        feats = {}
        for name, types in ops.HORIZON_BUCKETS.items():
            b = mine[mine["transfer_type"].isin(types)]
            day = b["hlo_updated_at"].dt.normalize()
            for h in ops.HORIZON_DAYS:
                for label, mask in (("first", day < signup + pd.Timedelta(days=h)),
                                    ("past", day > cut - pd.Timedelta(days=h))):
                    sel = b[mask]
                    usd = sum((abs(x) for x in sel["ledger_amount_in_usd"] if x is not None and not pd.isna(x)),
                              Decimal(0))
                    feats[f"{name}_count_{label}_{h}_days"] = len(sel)
                    feats[f"{name}_value_in_usd_{label}_{h}_days"] = round(float(usd), 4)
        out[uid] = feats
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_horizon_features_match_brute_force(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got_df = features.horizon_features(spark, data_dir)
    assert len(got_df.columns) == 1 + 96
    t = tables(spark, data_dir)
    valued = ledger_ops.value_transfers(t.transfers, rate_book(t), t.assets)
    ledger = ledger_ops.build_ledger(t.ledger_entries, t.operations, t.transfers, t.journals, valued).toPandas()
    users = t.users.select("id", "created_at").toPandas()
    want = _brute(ledger, users, AS_OF)
    got = {}
    for r in got_df.collect():
        d = r.asDict()
        uid = d.pop("user_id")
        got[uid] = {k: (round(float(v), 4) if isinstance(v, Decimal) else v) for k, v in d.items()}
    assert got.keys() == want.keys()
    bad = [(u, k, got[u][k], want[u][k]) for u in want for k in want[u] if abs(got[u][k] - want[u][k]) > 1e-4]
    assert not bad, bad[:5]
    assert any(v for f in got.values() for v in f.values()), "no activity counted at all"
