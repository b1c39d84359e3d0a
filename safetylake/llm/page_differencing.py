"""Main text extraction for web pages, by removing the lines each page shares with its nearest same-site neighbours.

Pages are sorted by host and path. Each is paired with its two nearest neighbours on the same host, their text
lines are aligned by longest common subsequence, and lines shared with both are treated as the site template.
Duplicates (pages on the same host with the same non-boilerplate lines) share the rank of their first occurrence
and all get the same neighbours.

Diffing alone has two failure modes, which HTML markup corrects where available. Ads and menus that vary between
pages are never shared, so lines marked as boilerplate (``FURNITURE``) are also removed. Articles can share text
with each other, so lines marked as article prose are always kept.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter
from os.path import commonprefix

import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    expr,
    get,
    lit,
    lower,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_extract,
    row_number,
    transform,
    xxhash64,
)

from safetylake.llm.alignment import lcs_indices
from safetylake.llm.documents import map_rows
from safetylake.llm.html_lines import FURNITURE, PROSE, extract_text_lines
from safetylake.operators.duplicates import deduplicate
from safetylake.operators.frames import disable_broadcast
from safetylake.operators.lookup import LookupTable, salted_join
from safetylake.operators.ordering import range_partitioned_running_total
from safetylake.session import materialize

MAX_NEIGHBOURS = 2
# Initial search radius, in pages before and after each page. It grows until no closer neighbour can exist.
SEARCH_RADIUS = 3
RADIUS_GROWTH_FACTOR = 16
# Sorted pages are compared in blocks of this size, which spreads a large host across many tasks.
PAGES_PER_BLOCK = 64

_URL = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:]*)(?::\d*)?([^#]*)"
_PARSED_SCHEMA = """page_id long, url string, version long, content long,
    lines array<string>, hashes array<int>, roles array<string>"""
_CANDIDATES_SCHEMA = "host string, content long, path_gap int, rank_gap long, rank long, hashes array<int>"
_DEDUP_KEY = ["host", "content"]
_PAGE_SORT_KEY = ["path", "page_id", "version", "page"]
_CANDIDATE_SORT_KEY = ["path_gap", "rank_gap", "rank"]


def extract_main_text(pages: DataFrame, block_size: int = PAGES_PER_BLOCK) -> DataFrame:
    """Return ``page_id``, ``url``, ``text`` and ``n_chars`` for each row of ``pages`` (``page_id``, ``url``, ``html``).

    Retained lines are joined with a single space. ``n_shared_lines`` counts lines removed by diffing, and
    ``n_marked_lines`` counts lines removed based on markup alone. ``block_size`` does not affect the result.

    Null and empty HTML produce empty text, and malformed HTML is parsed on a best-effort basis. Pages without
    neighbours, such as those with a null URL, are filtered by markup alone. Duplicates are never each other's
    neighbours, so each duplicate row is returned with its text. Null ids are allowed, and other columns are ignored.
    """
    source_df = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        xxhash64("html").alias("version"),
        make_valid_utf8(coalesce(col("html").cast("string"), lit(""))).alias("html"),
    )
    lines_df = map_rows(source_df, _parse_pages, _PARSED_SCHEMA).withColumn(
        "page", monotonically_increasing_id()
    )
    parsed_df = materialize(lines_df, compression="zstd")
    template_df = materialize(
        map_rows(
            _with_neighbours(parsed_df, block_size),
            _find_template_lines,
            "page long, shared array<int>",
        )
    )

    joined_df = (
        LookupTable(template_df, ["page"])
        .attach(parsed_df, ["page"])
        .withColumn("shared", expr("nvl(shared, array())"))
    )
    unshared_indices = array_except(transform("lines", lambda _, idx: idx), "shared")
    content_indices = F.filter(
        unshared_indices, lambda idx: get("roles", idx) != FURNITURE
    )
    extracted_df = joined_df.withColumn("staying", content_indices).withColumn(
        "text", array_join(transform("staying", lambda idx: get("lines", idx)), " ")
    )
    return extracted_df.selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "size(shared) AS n_shared_lines",
        "size(lines) - size(shared) - size(staying) AS n_marked_lines",
    )


def _parse_pages(pages: Iterator[dict]) -> Iterator[dict]:
    for page in pages:
        lines = extract_text_lines(page.pop("html"))
        texts = [text for text, _ in lines]
        hashes = [xxhash.xxh32_intdigest(text.encode()) - (1 << 31) for text in texts]
        page |= {"lines": texts, "hashes": hashes, "roles": [role for _, role in lines]}
        yield page | {
            "content": xxhash.xxh64_intdigest(
                str(sorted(_content_hashes(page))).encode()
            )
            - (1 << 63)
        }


def _content_hashes(page: dict) -> set[int]:
    return {
        line_hash
        for line_hash, role in zip(page["hashes"], page["roles"], strict=True)
        if role != FURNITURE
    }


def _with_neighbours(parsed_df: DataFrame, block_size: int) -> DataFrame:
    """Return pages that have neighbours, with the neighbours' line hashes in ``partners``. No line text is shuffled."""
    host = lower(regexp_extract("url", _URL, 1))
    path = regexp_extract("url", _URL, 2)
    with_host_df = parsed_df.withColumns({"host": host, "path": path}).filter(
        "host != ''"
    )
    deduped_df = deduplicate(
        with_host_df.select(*_DEDUP_KEY, *_PAGE_SORT_KEY), _DEDUP_KEY, _PAGE_SORT_KEY
    )
    ranked_df = range_partitioned_running_total(
        deduped_df, "1", "rank", ["host", *_PAGE_SORT_KEY]
    )
    ranked_hashes_df = ranked_df.join(
        disable_broadcast(parsed_df.select("page", "hashes", "roles")), "page"
    )
    neighbours_df = _find_neighbours(
        materialize(ranked_hashes_df.drop("page", "page_id", "version")), block_size
    )
    # Duplicates can differ in boilerplate, and therefore in line indices, so each is aligned separately.
    return salted_join(
        with_host_df.select(*_DEDUP_KEY, "page", "hashes", "roles"),
        neighbours_df,
        _DEDUP_KEY,
        "page",
    )


def _find_neighbours(deduped_df: DataFrame, block_size: int) -> DataFrame:
    """For each page, find same-host pages with the longest common path prefix, excluding supersets of its content."""
    resolved_dfs = []
    query_df = deduped_df
    reach = SEARCH_RADIUS
    while True:
        nearest_df = materialize(
            _find_nearest_within(reach, query_df, deduped_df, block_size)
        )
        resolved_dfs.append(nearest_df.filter("is_settled").drop("is_settled"))
        unresolved_df = nearest_df.filter("NOT is_settled")
        if unresolved_df.isEmpty():
            return reduce(DataFrame.unionByName, resolved_dfs)
        query_df = deduped_df.join(
            disable_broadcast(unresolved_df), _DEDUP_KEY, "left_semi"
        )
        reach = reach * RADIUS_GROWTH_FACTOR


def _find_nearest_within(
    reach: int, query_df: DataFrame, deduped_df: DataFrame, block_size: int
) -> DataFrame:
    """Find each query page's nearest neighbours within ``reach`` ranks. ``is_settled`` means no closer ones exist."""
    blocks_expr = f"sequence(greatest(rank - {reach}, 0) DIV {block_size}, (rank + {reach}) DIV {block_size})"
    query_blocks_df = query_df.selectExpr(
        "*", f"explode({blocks_expr}) AS block", "TRUE AS seeks"
    )
    reference_df = deduped_df.selectExpr(
        "*", f"rank DIV {block_size} AS block", "FALSE AS seeks"
    )
    if query_df is not deduped_df:
        reference_df = reference_df.join(
            query_blocks_df.select("block").distinct(), "block", "left_semi"
        )
    partitioned_df = (
        reference_df.unionByName(query_blocks_df)
        .repartition("block")
        .sortWithinPartitions("block", "seeks")
    )
    candidates_df = map_rows(
        partitioned_df, partial(_search_blocks, reach), _CANDIDATES_SCHEMA
    )

    candidate_rank = row_number().over(
        Window.partitionBy(*_DEDUP_KEY).orderBy(*_CANDIDATE_SORT_KEY)
    )
    top_candidates = (
        candidates_df.withColumn("place", candidate_rank)
        .filter(f"place <= {MAX_NEIGHBOURS}")
        .groupBy(*_DEDUP_KEY)
    )
    return top_candidates.agg(
        collect_list("hashes").alias("partners"),
        expr("every(hashes IS NOT NULL) AS is_settled"),
    )


def _search_blocks(reach: int, pages: Iterator[dict]) -> Iterator[dict]:
    """Yield the top candidates per query page in each block. A block's reference pages must precede its query pages."""
    for _, block in groupby(pages, itemgetter("block")):
        reference_pages = []
        for page in block:
            if page["seeks"]:
                yield from sorted(
                    _iter_candidates(page, reference_pages, reach),
                    key=itemgetter(*_CANDIDATE_SORT_KEY),
                )[:MAX_NEIGHBOURS]
            else:
                reference_pages.append(page | {"line_set": set(page["hashes"])})


def _iter_candidates(
    page: dict, reference_pages: list[dict], reach: int
) -> Iterator[dict]:
    """Yield candidate neighbours within ``reach``, plus a sentinel with null hashes for the pages beyond each boundary.

    The common prefix of sorted paths only shrinks with distance, so none of those pages is closer than its sentinel.
    A page without content cannot have neighbours, so it needs no sentinels.
    """
    content_hashes = _content_hashes(page)
    query_key = {name: page[name] for name in _DEDUP_KEY}
    for other in reference_pages:
        rank_gap = abs(other["rank"] - page["rank"])
        if rank_gap > reach or other["host"] != page["host"]:
            continue
        path_gap = len(page["path"]) - len(commonprefix([page["path"], other["path"]]))
        candidate = query_key | {"path_gap": path_gap, "rank": other["rank"]}
        if not content_hashes <= other["line_set"]:
            yield candidate | {"rank_gap": rank_gap, "hashes": other["hashes"]}
        if rank_gap == reach and content_hashes:
            yield candidate | {"rank_gap": reach + 1, "hashes": None}


def _find_template_lines(pages: Iterator[dict]) -> Iterator[dict]:
    for page in pages:
        common_indices = set.intersection(
            *(set(lcs_indices(page["hashes"], hashes)) for hashes in page["partners"])
        )
        if template_indices := sorted(
            idx for idx in common_indices if page["roles"][idx] != PROSE
        ):
            yield {"page": page["page"], "shared": template_indices}
