"""A global index of the captures in many archives, sorted by URL and capture time.

Each task sorts the captures it reads into a run. The runs are range-partitioned, and each
partition does a k-way merge with a loser tree (Knuth, "The Art of Computer Programming", volume 3,
section 5.4.1). Partitioning uses the full sort key, so a frequently captured URL is spread over
many partitions.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.llm.warc import read_warc
from pricetide.operators.skew import rank_within
from pricetide.scratch import materialize
from pricetide.session import get_shuffle_partitions

SORT_COLUMNS = ("url_key", "captured_at", "file", "offset")

_CAPTURE_KEY = ("url_key", "capture_no")
_URL_PATTERN = (
    r"^(?:[^/?#]*://(?:[^/?#]*@)?)?(?:www\.)?(?<host>[^/?#:]*)"
    r"(?::(?:80|443)\b)?(?<port>[^/?#]*)/?(?<path>[^?#]*)\??(?<query>[^#]*)"
)


def url_key(url: Column | str) -> Column:
    """The address in a form that sorts by domain: `com,example)/path?a=1&b=2`.

    Case, scheme, user, a leading `www.`, a default port, the order of query parameters and the
    fragment make no difference.
    """
    host, port, path, query = (
        F.regexp_extract(F.lower(url), _URL_PATTERN, group) for group in (1, 2, 3, 4)
    )
    domain = F.array_join(F.reverse(F.split(host, r"\.")), ",")
    sorted_query = F.array_join(F.sort_array(F.split(query, "&")), "&")
    return F.concat_ws(
        "?",
        F.concat(domain, port, F.lit(")/"), path),
        F.nullif(sorted_query, F.lit("")),
    )


def build_capture_index(
    archives: DataFrame, range_captures: int = 100_000
) -> DataFrame:
    """Return the records of `archives` with a `url_key` and no payload, sorted by `SORT_COLUMNS`.

    The result is range-partitioned with at most about `range_captures` rows per partition, so
    writing it produces globally sorted index files. `position` increases monotonically but is not
    consecutive. Captures of the same URL in the same second are ordered by file and offset.
    """
    captures = read_warc(archives, with_payload=False).withColumn(
        "url_key", url_key("url")
    )
    runs = materialize(captures.sortWithinPartitions(*SORT_COLUMNS))
    n_partitions = max(
        get_shuffle_partitions(archives.sparkSession),
        math.ceil(runs.count() / range_captures),
    )
    return (
        runs.repartitionByRange(n_partitions, *SORT_COLUMNS)
        .mapInArrow(_merge_range, runs.schema)
        .withColumn("position", F.monotonically_increasing_id())
    )


def with_capture_history(index: DataFrame) -> DataFrame:
    """Add each capture's rank within its URL (`capture_no`) and the URL's total (`n_captures`).

    `changed` flags a payload that differs from the previous capture's, and is null for the first.
    """
    ranked = rank_within(
        index.withColumnRenamed("position", "place"), ["url_key"], ["place"]
    )
    numbered = ranked.withColumnsRenamed(
        {"position": "capture_no", "group_size": "n_captures"}
    )
    previous = numbered.select("url_key", F.col("capture_no") + 1, "payload_digest")
    return (
        numbered.join(
            previous.toDF(*_CAPTURE_KEY, "previous"), list(_CAPTURE_KEY), "left"
        )
        .withColumn("changed", F.col("payload_digest") != F.col("previous"))
        .withColumnRenamed("place", "position")
        .drop("previous")
    )


def merge_runs(runs: Sequence[Iterable]) -> Iterator:
    """Merge k sorted runs of non-None values, with about log2(k) comparisons per value."""
    sources = [iter(run) for run in runs]
    heads = [next(source, None) for source in sources]
    k = len(sources)

    def precedes(i: int, j: int) -> bool:
        return heads[j] is None or (heads[i] is not None and heads[i] < heads[j])

    # Run i is leaf k + i. Each internal node stores the loser and propagates the winner upwards.
    winners, losers = [0] * k + [*range(k)], [0] * k
    for node in range(k - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if precedes(right, left) else (left, right)
        )
    winner = winners[1] if k else None
    while k and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(sources[winner], None)
        node = k + winner
        while node := node // 2:
            if precedes(losers[node], winner):
                winner, losers[node] = losers[node], winner


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the sorted runs in one range partition.

    A new run starts wherever the key decreases, so the result is correct for any input order.
    """
    if not (input_batches := list(batches)):
        return
    captures = pa.Table.from_batches(input_batches)
    columns = (captures[name].to_numpy().tolist() for name in SORT_COLUMNS)
    keys = list(zip(*columns, range(len(captures))))
    boundaries = [row for row in range(1, len(keys)) if keys[row] < keys[row - 1]]
    runs = [keys[start:stop] for start, stop in pairwise([0, *boundaries, len(keys)])]
    yield from captures.take([key[-1] for key in merge_runs(runs)]).to_batches()
