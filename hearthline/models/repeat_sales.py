"""Monthly repeat-sales price index (Bailey, Muth and Nourse, 1963).

Only sales of the same home are compared, so changes in the mix of homes do not affect the index.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hearthline.functions.months import month_key
from hearthline.sources.literals import create_literal_df

_INDEX_SCHEMA = "yrmo string, pair_count bigint, price_index double"


def repeat_sales_index(pairs: DataFrame) -> DataFrame:
    """Estimate a monthly ``price_index`` from ``repeat_sale_pairs`` output by least squares.

    The first month is the base period, with an index of 100. The index is null for months that no
    chain of sale pairs connects to it. Spark aggregates the pairs to a count and a sum per pair of
    calendar months, which is sufficient for the normal equations. The data collected to the driver
    is therefore bounded by the time span: at most 720,000 rows for a century.
    """
    month_pairs = (
        pairs.groupBy(
            month_key("previous_date").alias("bought"),
            month_key("closedate").alias("sold"),
        )
        .agg(expr("count(*) AS pairs"), expr("sum(ln(resale_ratio)) AS gain"))
        .filter("bought != sold")
        .toArrow()
    )
    if not month_pairs.num_rows:
        return create_literal_df(pairs.sparkSession, [], _INDEX_SCHEMA)

    endpoints = np.array(
        [month_pairs["bought"].to_pylist(), month_pairs["sold"].to_pylist()]
    )
    months = np.unique(endpoints)
    buy_idx, sell_idx = months.searchsorted(endpoints)
    log_returns = month_pairs["gain"].to_numpy()
    net_log_returns = np.bincount(sell_idx, log_returns, len(months)) - np.bincount(
        buy_idx, log_returns, len(months)
    )
    adjacency = np.zeros((len(months), len(months)), dtype=np.int64)
    adjacency[buy_idx, sell_idx] = adjacency[sell_idx, buy_idx] = month_pairs[
        "pairs"
    ].to_numpy()
    pair_counts = adjacency.sum(axis=1)

    connected_idx = _months_connected_to_base(adjacency)[1:]
    laplacian = (np.diag(pair_counts) - adjacency)[np.ix_(connected_idx, connected_idx)]
    levels = 100 * np.exp(np.linalg.solve(laplacian, net_log_returns[connected_idx]))
    price_index = {0: 100.0} | dict(zip(connected_idx.tolist(), levels.tolist()))
    rows = (
        (month, int(pair_counts[i]), price_index.get(i))
        for i, month in enumerate(months.tolist())
    )
    return create_literal_df(pairs.sparkSession, rows, _INDEX_SCHEMA)


def _months_connected_to_base(adjacency: np.ndarray) -> np.ndarray:
    visited = frontier = np.arange(len(adjacency)) == 0
    while frontier.any():
        frontier = adjacency[frontier].any(axis=0) & ~visited
        visited = visited | frontier
    return np.flatnonzero(visited)
