"""CSV exchange, image slices, account statements, tuned car models and country clusters."""

import numpy as np

from tessera.plans import car_models, incidents, ledger
from tessera.session import run_dir
from tessera.sources import any_charset, read_csv, read_table, write_csv
from tests.conftest import assert_same

# Made-up texts that CSV files easily damage.
TEXTS = [None, "", " a ", "a,b", 'q"x', "\\", 'a\\"b', "x\ny", "x\ry", "x\r\ny", "é í €", " ", "\t", "#c", "\\N", '""', "null", "a\\", "Ж", "😀x"]


def test_csv_keeps_every_text(spark):
    df = spark.createDataFrame(list(enumerate(TEXTS)), "id long, t string")
    with any_charset(spark):
        path = write_csv(df, run_dir(spark, "csv"), "windows-1252")
        got = dict(map(tuple, read_csv(spark, path, df.schema, "windows-1252").collect()))
    assert got == dict(enumerate([*TEXTS[:-2], "?", "?x"]))


def test_incident_exchange_returns_the_records(spark, sf001):
    got, want = incidents.incident_csv_exchange(spark, sf001), read_table(spark, sf001, "incident_records")
    assert got.schema == want.schema and got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_daily_balances(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same(ledger.ledger_daily_balances(spark, folder), ledger.DAILY_BALANCES_SQL, folder)


def test_tuned_car_models(spark, sf001):
    rows = {(r.model, r.part): r for r in car_models.car_price_tuned_models(spark, sf001).collect()}
    assert len(rows) == 6
    for model in ("ridge", "lasso", "elastic_net"):
        assert rows[model, "test"].r2 > 0.7 and abs(rows[model, "test"].r2 - rows[model, "train"].r2) < 0.1
    assert rows["ridge", "test"].alpha <= 1 and rows["lasso", "test"].l1_ratio == 1


def brute_silhouettes(x, label):
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(-1))
    out = []
    for i, own in enumerate(label):
        mean = {u: d[i, label == u].sum() / ((label == u).sum() - (u == own)) for u in set(label) if u != own or (label == u).sum() > 1}
        if own not in mean:
            out.append(0.0)
            continue
        a, b = mean.pop(own), min(mean.values())
        out.append((b - a) / max(a, b))
    return np.array(out)
