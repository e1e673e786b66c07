"""Test the shuffle volume of PageRank iterations."""

import pytest

from tests.event_log import logged
from tillstar.operators.graphs import basket_pagerank
from tillstar.operators.itemsets import Baskets


def test_basket_items_are_not_reshuffled_every_iteration(spark, tmp_path, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(60_000).selectExpr(
        "id div 4 AS b", "bigint(sqrt(pmod(hash(id), 900))) AS i"
    )
    baskets = Baskets.of(df, "b", "i")
    with logged(spark, tmp_path) as log:
        scores = [row.score for row in basket_pagerank(baskets).collect()]
    assert (len(scores), sum(scores)) == (30, pytest.approx(1))
    assert 0 < sum(log.shuffled_rows()) < 4 * 60_000
