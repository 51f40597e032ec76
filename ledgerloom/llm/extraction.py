"""Extract article text from web pages using wrappers (page templates) inferred per host."""

from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    lower,
    nullif,
    pmod,
    regexp_extract,
    spark_partition_id,
)

from ledgerloom.llm.main_text import extract_main_blocks
from ledgerloom.llm.page_tokens import PAGE, Term, read_page
from ledgerloom.llm.regions import Region
from ledgerloom.llm.texts import pack_row_struct, sanitize_text, with_arrow_columns
from ledgerloom.llm.workers import prepare_workers
from ledgerloom.llm.wrappers import (
    generalize_wrapper,
    merge_rare_names,
    from_json,
    to_json,
)
from ledgerloom.skew import join_lookup
from ledgerloom.workspace import stored

MAX_CACHED_HOSTS = 512
NUM_SALTS = 128
SAMPLES_PER_MERGE = 64


def extract_host(url: Column | str = "url") -> Column:
    """Return the lowercase host of a URL, or null if it has none. The scheme is optional."""
    pattern = r"^\s*+(?:[A-Za-z][A-Za-z0-9+.-]*+://|//)?+(?:[^/?#@]*+@)?(\[[^\]]*+\]|[^/?#:\s]*)"
    return nullif(lower(regexp_extract(url, pattern, 1)), lit(""))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Return one row per ``host`` with the JSON ``wrapper`` inferred from all of its pages.

    Pages are not shuffled: each task aligns the pages in its own partition. A host's partial
    wrappers are then merged in salted groups, and a final stage merges the at most ``NUM_SALTS``
    results. No term is dropped, but rare names are merged at every stage, so wrapper size grows
    with the variety of a host's layouts rather than its page count.
    """
    prepare_workers(pages.sparkSession)
    schema = "host string, salt int, wrapper string"
    salt = pmod(spark_partition_id(), NUM_SALTS).alias("salt")
    wrappers = (
        pages.filter(extract_host().isNotNull())
        .select(
            extract_host().alias("host"), salt, sanitize_text("html").alias("sample")
        )
        .mapInArrow(partial(_merge_samples_into_wrappers, read_page), schema)
    )
    # Materialize so that a task retry cannot assign pages to different groups.
    wrappers = stored(wrappers)
    for stage_salt in (col("salt"), lit(0)):
        wrappers = (
            wrappers.withColumn("salt", stage_salt)
            .repartition("host", "salt")
            .sortWithinPartitions("host", "salt", "wrapper")
            .mapInArrow(partial(_merge_samples_into_wrappers, from_json), schema)
        )
    return wrappers.drop("salt")


def _merge_samples_into_wrappers(
    read: Callable[[str], Term], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge (host, salt, sample) rows into wrappers. Consecutive rows with one key yield one."""
    wrappers: dict[tuple[str, int], Term] = {}
    sample_counts: Counter[tuple[str, int]] = Counter()
    schema = pa.schema(
        {"host": pa.string(), "salt": pa.int32(), "wrapper": pa.string()}
    )

    def flush() -> pa.RecordBatch:
        for wrapper in wrappers.values():
            merge_rare_names(wrapper)
        columns = [*map(list, zip(*wrappers)), list(map(to_json, wrappers.values()))]
        wrappers.clear()
        sample_counts.clear()
        return pa.record_batch(columns, schema=schema)

    for hosts, salts, samples in (batch.columns for batch in batches):
        for key, sample in zip(zip(hosts.to_pylist(), salts.to_pylist()), samples):
            if key not in wrappers and len(wrappers) == MAX_CACHED_HOSTS:
                yield flush()
            generalize_wrapper(
                wrappers.setdefault(key, Term(PAGE)), read(sample.as_py())
            )
            sample_counts[key] += 1
            if sample_counts[key] % SAMPLES_PER_MERGE == 0:
                merge_rare_names(wrappers[key])
    if wrappers:
        yield flush()


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Add a ``text`` column with the article blocks from ``html``, separated by blank lines.

    Each page is joined to a wrapper on the host of its ``url``. The article is the wrapper region
    whose slots hold most of the host's variable prose. Template boilerplate and link containers are
    excluded, as is anything whose tag, name or heading marks it as a menu, ad, notice, form or
    comment section. The container holding the article is never excluded by name alone, and
    unlabeled comments are detected by their repeating structure. If containers tie, or none holds
    most of the prose, all of them are kept.

    If ``wrappers`` is omitted, they are inferred from ``pages``. A page with no host or wrapper is
    used as its own template. HTML that is null, empty or has no article yields an empty string.
    Duplicate rows are preserved, and an existing ``text`` column is overwritten.
    """
    wrappers = stored(infer_wrappers(pages)) if wrappers is None else wrappers
    passthrough_df = pages.drop("text")
    packed_df = passthrough_df.select(
        pack_row_struct(passthrough_df), extract_host().alias("host")
    )
    joined_df = join_lookup(packed_df, wrappers.select("host", "wrapper"), ["host"])
    input_cols = sanitize_text("row.html"), col("wrapper")
    extracted_df = with_arrow_columns(
        joined_df, _extract_text_batch, pa.struct({"text": pa.string()}), *input_cols
    )
    return extracted_df.select("row.*", "text")


@lru_cache(maxsize=128)
def _load_site_region(wrapper: str | None) -> Region | None:
    return Region.of(from_json(wrapper)) if wrapper else None


def _extract_text_batch(pages: pa.Array, wrappers: pa.Array) -> Iterator[tuple]:
    for page, wrapper in zip(pages, wrappers):
        yield (
            "\n\n".join(
                extract_main_blocks(
                    read_page(page.as_py()), _load_site_region(wrapper.as_py())
                )
            ),
        )
