"""Extract the main text of web pages using wrappers induced from all pages of each host.

Each task aggregates its pages into partial wrappers per host, which are then merged in two stages. Induction
therefore shuffles no pages, and very large hosts do not cause skew. Every page is then aligned with its host's
wrapper. Template text is dropped, and only the variable slots within the main content are kept, since menus,
adverts and comments vary too.
"""

from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    lit,
    lower,
    nullif,
    regexp_extract,
    spark_partition_id,
    struct,
)

from shelfmark.llm import dom, wrappers
from shelfmark.llm.batches import SLICE_BYTES, batch_by_size, text_slices
from shelfmark.llm.lookup import salted_left_join
from shelfmark.llm.main_content import main_text
from shelfmark.llm.tables import null_to_empty
from shelfmark.plans.joins import fits_broadcast
from shelfmark.plans.scratch import materialize

WRAPPER_SCHEMA = "host string, wrapper string"
# Maximum wrappers cached per task, and maximum tasks per host in the first merge stage.
OPEN_WRAPPERS = 256
MERGE_WIDTH = 64
# Once a wrapper exceeds this many slots, the task flushes it untruncated and starts a new one for that host.
OPEN_SLOTS = 1000
_HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]+)"


def _host() -> Column:
    return nullif(lower(regexp_extract("url", _HOST, 1)), lit("")).alias("host")


def _parse_page_wrapper(html: str) -> wrappers.Slot:
    return wrappers.build_page_wrapper(dom.parse(html))


def _iter_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, str]]:
    for batch in batches:
        for chunk in text_slices(batch[1]):
            yield from zip(batch[0][chunk].to_pylist(), batch[1][chunk].to_pylist())


def _serialize_wrappers(
    host_wrappers: Iterator[tuple[str, wrappers.Slot]],
) -> Iterator[pa.RecordBatch]:
    rows = (
        {"host": host, "wrapper": wrappers.dumps(wrapper)}
        for host, wrapper in host_wrappers
    )
    return map(
        pa.RecordBatch.from_pylist,
        batch_by_size(rows, lambda row: len(row["wrapper"]), SLICE_BYTES),
    )


def _aggregate_page_wrappers(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def aggregate_by_host() -> Iterator[tuple[str, wrappers.Slot]]:
        cache: dict[str, wrappers.Slot] = {}
        for host, html in _iter_pairs(batches):
            page = wrappers.without_text(_parse_page_wrapper(html))
            cache[host] = (
                wrappers.merge(cache.pop(host), page) if host in cache else page
            )
            if len(cache[host].walk()) > OPEN_SLOTS:
                yield host, cache.pop(host)
            if len(cache) > OPEN_WRAPPERS:
                lru_host = next(iter(cache))
                yield lru_host, cache.pop(lru_host)
        yield from cache.items()

    return _serialize_wrappers(aggregate_by_host())


def _merge_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    by_host = groupby(_iter_pairs(batches), itemgetter(0))
    return _serialize_wrappers(
        (host, reduce(wrappers.merge, (wrappers.loads(raw) for _, raw in rows)))
        for host, rows in by_host
    )


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """Induce one JSON wrapper per host from ``url, html`` rows, as ``host, wrapper``. Skip URLs without a host."""
    partial_wrappers = (
        pages.select(_host(), "html")
        .dropna()
        .mapInArrow(_aggregate_page_wrappers, WRAPPER_SCHEMA)
    )
    for salt in (spark_partition_id() % MERGE_WIDTH, lit(0)):
        shuffled = (
            partial_wrappers.withColumn("lane", salt)
            .repartition("host", "lane")
            .sortWithinPartitions("host", "wrapper")
        )
        partial_wrappers = shuffled.mapInArrow(_merge_sorted, WRAPPER_SCHEMA)
    return partial_wrappers


def _with_wrappers(pages: DataFrame, host_wrappers: DataFrame) -> DataFrame:
    """Join each page to its host's ``wrapper``, using a salted join if the wrappers are too large to broadcast."""
    pages_with_host = pages.select(
        "page_id", "url", null_to_empty("html").alias("html"), _host()
    )
    if fits_broadcast(host_wrappers):
        return pages_with_host.join(broadcast(host_wrappers), "host", "left")
    return salted_left_join(
        pages_with_host, host_wrappers, "host", spread_by=struct("page_id", "url")
    )


def extract_main_text(
    pages: DataFrame, host_wrappers: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id, url, text`` for every ``page_id, url, html`` row, including duplicates.

    The text contains the article's blocks in page order, one per line, and is empty for null html. Wrappers are
    induced from ``pages`` unless ``host_wrappers`` is given. A page with an unknown host, or whose host has no
    other distinct page, has no template, so extraction relies on its markup alone.
    """
    if host_wrappers is None:
        host_wrappers = materialize(induce_wrappers(pages))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        load_wrapper = lru_cache(OPEN_WRAPPERS)(wrappers.loads)
        for batch in batches:
            for chunk in text_slices(batch["html"]):
                rows = zip(
                    batch["html"][chunk].to_pylist(),
                    batch["wrapper"][chunk].to_pylist(),
                )
                texts = [
                    main_text(_parse_page_wrapper(html), raw and load_wrapper(raw))
                    for html, raw in rows
                ]
                yield batch[chunk].select(["page_id", "url"]).append_column(
                    "text", pa.array(texts, pa.string())
                )

    schema = f"{pages.select('page_id', 'url').schema.toDDL()}, text string"
    return _with_wrappers(pages, host_wrappers).mapInArrow(extract, schema)
