import os

import duckdb
import pytest

from tickflow.plans import market

PAIRS = [
    (market.publication_id_drift, market.PUBLICATION_ID_DRIFT_SQL),
    (market.reanchored_catch_up, market.REANCHORED_CATCH_UP_SQL),
    (market.republished_files, market.REPUBLISHED_FILES_SQL),
    (market.continuous_futures_series, market.CONTINUOUS_FUTURES_SERIES_SQL),
    (market.commodity_return_correlations, market.COMMODITY_RETURN_CORRELATIONS_SQL),
    (market.option_underlying_prices, market.OPTION_UNDERLYING_PRICES_SQL),
]


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: [(v is None, str(v) if not isinstance(v, float) else f"{v:.5e}") for v in r])


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_job_matches_reference_sql(spark, data_dir, tables, job, sql):
    folder = os.path.join(data_dir, tables)
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    wanted = con.execute(sql)
    got = job(spark, folder)
    assert [c.lower() for c in got.columns] == [d[0].lower() for d in wanted.description]
    got, wanted = _sorted(got.collect()), _sorted(wanted.fetchall())
    assert len(got) == len(wanted) > 0
    for a, b in zip(got, wanted):
        assert [v if not isinstance(v, float) else pytest.approx(v, rel=1e-9, nan_ok=True) for v in b] == list(a)
