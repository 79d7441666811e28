import datetime as dt
from random import Random

from pyspark.sql import functions as F

from trisketch.operators.ledger import add_load, read_ledger


def rows_of(spark, state):
    return sorted(map(tuple, read_ledger(spark, state).collect()))


def test_loads_in_any_order_give_one_ledger(spark, scratch):
    random = Random(3)
    start = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(random.randrange(2), random.randrange(12), random.randrange(12), start + dt.timedelta(hours=random.randrange(96)))
            for _ in range(160)] + [(0, None, 1, start), (1, 2, None, start)]
    table = spark.createDataFrame(rows, "graph_id long, src long, dst long, loaded_at timestamp")
    add_load(table, f"{scratch}/whole")
    expected = rows_of(spark, f"{scratch}/whole")
    assert sum(r[3] for r in expected) > 20
    # The last days come first, so edges turn out to be older than known; one load comes twice.
    late = F.col("loaded_at") >= F.lit(start + dt.timedelta(hours=40))
    add_load(table.where(late), f"{scratch}/1")
    add_load(table.where(~late), f"{scratch}/2", f"{scratch}/1")
    assert rows_of(spark, f"{scratch}/2") == expected
    add_load(table.where(late), f"{scratch}/3", f"{scratch}/2")
    assert rows_of(spark, f"{scratch}/3") == expected
