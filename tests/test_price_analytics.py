import math
import random
import statistics

import numpy as np
import pytest

from tickflow.operators.price_checks import suspect_price_ticks
from tickflow.operators.risk import commodity_return_correlations, implied_volatility, option_implied_volatility
from tickflow.schema import HEADER_LINE

normal = statistics.NormalDist().cdf


def test_suspect_ticks_match_a_plain_search(spark):
    rng = random.Random(3)
    files = {}
    for name in ("b.csv", "a.csv"):
        files[name] = [
            (rng.choice(["CZ", "cz"]), rng.choice("CF"), rng.randrange(90000, 90300, 100) + rng.randrange(60),
             rng.choice([100.0, 101.5, 99.25, 120.0, -4.0]))
            for _ in range(150)
        ]
    files["c.csv"] = files["a.csv"]  # landed again under a greater name
    lines = [(name, 1, HEADER_LINE) for name in files] + [
        (name, i, f"{comm},{kind},H,2025,0,2025-03-03,{time},{price},,1")
        for name, rows in files.items() for i, (comm, kind, time, price) in enumerate(rows, 2)
    ] + [("d.csv", 1, HEADER_LINE), ("d.csv", 2, "alone,F,H,2025,0,2025-03-03,90000,5,,1"),
         ("d.csv", 3, "CZ,F,H,2025,0,2025-03-03,99999,5000,,1"), ("d.csv", 4, "CZ,F,H,2025,0,,90000,5000,,1")]
    wanted = set()
    for comm in ("CZ", "cz"):
        day = sorted((time, name, i, price) for name in ("a.csv", "b.csv")
                     for i, (c, kind, time, price) in enumerate(files[name], 2) if c == comm and kind == "F")
        for at, (_, name, i, price) in enumerate(day):
            middle = statistics.median(t[3] for t in day[max(at - 3, 0):at] + day[at + 1:at + 4])
            if abs(price - middle) > 0.05 * abs(middle):
                wanted.add((name, i, middle))
    found = suspect_price_ticks(
        spark.createDataFrame(lines, "source_file string, line_no bigint, line_text string"), neighbours=3, block_rows=5
    ).collect()
    assert {(r.source_file, r.line_no, r.reference_price) for r in found} == wanted
    assert len(found) == len(wanted) > 20


def _black(forward, strike, years, volatility, call):
    s = volatility * math.sqrt(years)
    d = math.log(forward / strike) / s + s / 2
    value = forward * normal(d) - strike * normal(d - s)
    return value if call else value - forward + strike


def test_implied_volatility_gives_the_price_back():
    cases = [(f, k, t, v, c) for f in (80.0, 100.0, 130.0) for k in (90.0, 100.0) for t in (0.1, 2.0)
             for v in (0.15, 0.6, 2.0) for c in (True, False)]
    forward, strike, years, volatility, call = (np.array(column) for column in zip(*cases))
    price = np.array([_black(*case) for case in cases])
    clear = price - np.maximum(np.where(call, forward - strike, strike - forward), 0) > 1e-6
    assert clear.sum() > 60
    found = implied_volatility(price, forward, strike, years, call)
    assert found[clear] == pytest.approx(volatility[clear], rel=1e-6)
    scaled = implied_volatility(price * 8, forward * 8, strike * 8, years, call)
    assert scaled[clear] == pytest.approx(found[clear], rel=1e-12)


def test_options_without_a_volatility_stay_with_null(spark):
    price = _black(100.0, 100.0, 31 / 365, 0.4, True)
    day = "date'2025-03-31'"
    rows = " union all ".join(
        f"select 'CZ' Comm, '{kind}' Contract_Type, '{month}' Mth_Code, 2025 Year, float({strike}) Strike, {day} Trade_Date, "
        f"{time} Log_Time, float({tick}) Price, double(100) underlying_price"
        for kind, month, strike, time, tick in [
            ("C", "J", 101, 1, 50), ("C", "J", 101, 2, 3), ("C", "J", 101, 2, 5),  # the last second's mean is 4
            ("P", "J", 120, 1, 19),  # below its exercise value
            ("C", "J", 90, 1, 100),  # as dear as the future itself
            ("C", "H", 100, 1, price),  # delivery ends on the trade date
            ("C", "A", 100, 1, price), ("C", "JJ", 100, 1, price), ("C", "", 100, 1, price),
            ("P", "J", 0, 1, price), ("P", "J", 100, 1, "'NaN'"),
        ]
    )
    got = {(r.Mth_Code, r.Strike): r for r in option_implied_volatility(spark.sql(rows)).collect()}
    assert set(got) == {("J", 101), ("J", 120), ("J", 90), ("H", 100), ("A", 100), ("JJ", 100), ("", 100)}
    assert {key for key, row in got.items() if row.implied_vol is not None} == {("J", 101)}
    row = got["J", 101]
    assert row.option_price == 4
    assert _black(100, 101, 30 / 365, row.implied_vol, True) == pytest.approx(4, rel=1e-9)


def test_correlations_need_enough_changing_returns(spark):
    prices = {
        "A": [100 + (i * 7) % 11 for i in range(25)],
        "B": [3 * (100 + (i * 7) % 11) for i in range(25)],
        "C": [50] * 25,
        "D": [9, 8, 7],
        "E": [1],
    }
    rows = [(c, i, float(p)) for c, values in prices.items() for i, p in enumerate(values)]
    series = spark.createDataFrame(rows, "Comm string, i int, price double").selectExpr(
        "Comm", "date_add(date'2025-01-01', i) Trade_Date", "price", "price adjusted_price"
    )
    got = {(r.comm_a, r.comm_b): (r.n_returns, r.correlation) for r in commodity_return_correlations(series).collect()}
    assert got.pop(("A", "B")) == (24, pytest.approx(1))
    assert got == {("A", "C"): (24, None), ("B", "C"): (24, None), ("A", "D"): (2, None), ("B", "D"): (2, None), ("C", "D"): (2, None)}
