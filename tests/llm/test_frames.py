from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.builders import make_df
from wakeline.llm.frames import with_exclusive_running_total
from wakeline.session import with_settings

SCHEMA = "id long, key string, draw double, weight long"


def add_preceding_totals(df):
    return with_exclusive_running_total(
        df, "before", "key", F.col("draw"), F.col("weight"), ties=["id"]
    )


@pytest.mark.parametrize("stretches", [1, 7])
def test_running_totals_match_sequential_sum_per_key(spark, stretches):
    rng = Random(5)
    keys = ["hot"] * 6 + ["rare", "", None]
    rows = [
        (row_id, rng.choice(keys), rng.randrange(40) / 40, rng.randrange(4))
        for row_id in range(300)
    ]
    expected, running_totals = [], Counter()
    for row_id, key, draw, weight in sorted(rows, key=lambda row: (row[2], row[0])):
        expected.append((row_id, key, draw, weight, running_totals[key]))
        running_totals[key] += weight

    df = with_settings(
        make_df(spark, rows, SCHEMA), {"spark.sql.shuffle.partitions": stretches}
    )
    assert sorted(map(tuple, add_preceding_totals(df).collect())) == sorted(expected)


def test_running_total_plan_has_no_join(spark, capsys):
    add_preceding_totals(make_df(spark, [(1, "only", 0.5, 1)], SCHEMA)).explain()
    assert "Join" not in capsys.readouterr().out
