"""The fraud model scores later transactions well enough to be useful."""

from __future__ import annotations

import numpy as np

from ledgerlens import jobs


def _auc(scores, labels):
    order = np.argsort(scores, kind="mergesort")
    s, y = np.asarray(scores)[order], np.asarray(labels)[order]
    ranks = np.empty(len(s))
    i = 0
    while i < len(s):
        j = i
        while j + 1 < len(s) and s[j + 1] == s[i]:
            j += 1
        ranks[i:j + 1] = (i + j) / 2 + 1
        i = j + 1
    pos = y.sum()
    neg = len(y) - pos
    return (ranks[y == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)


def test_fraud_model_auc_on_later_steps(spark, sf001):
    scored = jobs.fraud_model_scores(spark, sf001).toPandas()
    assert scored["fraud_score"].between(0, 1).all()
    assert scored["transaction_id"].is_unique
    labelled = scored.dropna(subset=["is_fraud"])
    assert labelled["is_fraud"].sum() > 0
    assert _auc(labelled["fraud_score"].to_numpy(), labelled["is_fraud"].astype(int).to_numpy()) >= 0.9
