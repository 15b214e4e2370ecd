"""Extract the main text of web pages using a suffix array over each host's pages.

A host's pages are tokenized into words and block tags, then concatenated. Suffixes with a common prefix are adjacent
in the suffix array, which reveals every long substring shared by several distinct pages. Blocks covered by these
repeats are treated as the host's template and removed, and the unique text between them is kept.

Repetition alone is not enough: reader comments and rotating ads are unique, and articles quote each other. Each page
therefore gets a main container, chosen by its unique text; markup such as ``<article>`` only increases the weight of
that text. Content outside the container is dropped, as is anything marked up as boilerplate. A form or layout class
wrapping the main container does not cause removal. Within the article, only text repeated on most pages is template.

Large hosts are hash-partitioned into shards of bounded size, each with its own suffix array. Shards only compute
partial counts: duplicates, repeats and the main container are determined from host-level aggregates, so sharding
does not affect the output.
"""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, islice
from math import ceil, inf
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructField, StructType
from xxhash import xxh3_64_intdigest

from unitledger.llm.batches import map_texts
from unitledger.llm.corpus import sanitize_text
from unitledger.llm.html_blocks import Block, Zone, parse_blocks
from unitledger.llm.url_filter import extract_host
from unitledger.operators.joins import join_skewed
from unitledger.operators.picks import aggregate_by_key
from unitledger.session import configure
from unitledger.sources.scratch import materialize_for_join, materialize

SHARD_BYTES = 1 << 20

# Parsing costs far more per byte than Spark assumes when it sizes tasks, so size them by HTML bytes instead.
TASK_BYTES = 6 << 20

# A host's repeats are replicated to all its shards, so keep about this many pages per shard even above the byte target.
_SHARD_PAGES = 50
_PAGE_BYTES = 256

# Fraction of the repeat threshold that all shards combined may leave unreported until the exact count. Must be below 1.
_SLACK = 0.75

# Score per unique character in each zone, and the penalty factor inside elements that may be boilerplate.
_ZONE_WEIGHTS = {Zone.UNMARKED: 1, Zone.MAIN: 8, Zone.ARTICLE: 16}
_SUSPECT_WEIGHT = 1 / 8

_SHARD_KEY_COLS = ["host", "shard"]
_RESULT_SCHEMA = "text string, n_chars long, template_blocks long"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TemplateRule:
    """Thresholds for template detection.

    A block is template if repeats of at least ``repeat_tokens`` tokens cover ``covered_share`` of its tokens.
    A repeat must occur on ``page_share`` of the host's distinct pages, and on at least two. Within the article it
    must occur on ``article_page_share`` of them, plus ``mark_weight`` more pages to override explicit article markup.
    """

    repeat_tokens: int = 6
    covered_share: float = 0.6
    page_share: float = 0.01
    article_page_share: float = 0.6
    mark_weight: float = 1.5


class _ClassifiedBlock(NamedTuple):
    """A block with flags for coverage by any repeats (``repeated``) and by repeats on most pages (``everywhere``)."""

    block: Block
    repeated: bool
    everywhere: bool

    def is_unique_prose(self) -> bool:
        return (
            self.block.zone <= Zone.ARTICLE
            and not self.repeated
            and not self.block.mostly_links
        )


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffixes sorted by their first ``depth`` tokens and then by position, and the rank of each suffix.

    Uses prefix doubling. Suffixes with the same first ``depth`` tokens share a rank. Sorting any deeper is
    unnecessary, since a longer repeat covers the same tokens as its substrings of this length.
    """
    ranks, length = tokens.astype(np.int64), 1
    while True:
        step = min(length, depth - length)
        keys = ranks * (len(ranks) + ranks.max() + 2) + np.append(
            ranks[step:] + 1, np.zeros_like(ranks[:step])
        )
        order = np.argsort(keys, kind="stable" if length + step == depth else None)
        ranks[order] = np.cumsum(np.diff(keys[order], prepend=-1) > 0) - 1
        length += step
        if length == depth:
            return order, ranks


def compute_repeat_page_counts(
    tokens: np.ndarray, page_ids: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Return, per token, the highest page count of any n-gram containing it. ``page_ids`` must be non-decreasing."""
    order, ranks = build_suffix_array(tokens, ngram_size)
    is_new_page = (
        np.diff(ranks[order], prepend=-1) | np.diff(page_ids[order], prepend=-1)
    ) != 0
    return _sliding_max(np.bincount(ranks[order][is_new_page])[ranks], ngram_size)


def _sliding_max(values: np.ndarray, window_size: int) -> np.ndarray:
    maxima = values.copy()
    for lag in range(1, window_size):
        np.maximum(maxima[lag:], values[:-lag], out=maxima[lag:])
    return maxima


def extract_host_texts(
    pages: Sequence[list[Block]], rule: TemplateRule
) -> list[tuple[str, int]]:
    """Return the main text and the number of repeated blocks for each page of a single host."""
    story_ids = _assign_story_ids(pages)
    order = np.argsort(story_ids, kind="stable")
    classified_blocks = iter(
        _classify_blocks([pages[i] for i in order], story_ids[order], rule)
    )
    blocks_by_page = {i: list(islice(classified_blocks, len(pages[i]))) for i in order}
    unique_chars = _count_unique_chars(
        list(chain.from_iterable(blocks_by_page.values()))
    )
    return _assemble_texts([blocks_by_page[i] for i in range(len(pages))], unique_chars)


def _count_unique_chars(classified_blocks: list[_ClassifiedBlock]) -> Counter:
    unique_chars = Counter()
    for block, *_ in filter(_ClassifiedBlock.is_unique_prose, classified_blocks):
        unique_chars[block.container] += len(block.text)
    return unique_chars


def _assemble_texts(
    pages: list[list[_ClassifiedBlock]], unique_chars: Counter
) -> list[tuple[str, int]]:
    return [
        (
            "\n".join(
                entry.block.text for entry in _select_article_blocks(page, unique_chars)
            ),
            sum(entry.repeated for entry in page),
        )
        for page in pages
    ]


def _get_candidate_texts(page: list[Block]) -> tuple[str, ...]:
    """Return the distinct block texts that may belong to the article, longest first."""
    texts = {block.text for block in page if block.zone <= Zone.ARTICLE}
    return tuple(sorted(texts, key=lambda text: (len(text), text), reverse=True))


def _assign_story_ids(pages: Sequence[list[Block]]) -> np.ndarray:
    """Assign each page a story ID, shared by duplicate pages so that they are counted once.

    Pages are duplicates if they have the same longest block, preferring blocks that are not common across the host.
    """
    page_texts = list(map(_get_candidate_texts, pages))
    variants = set(page_texts)
    doc_freq = Counter(text for texts in variants for text in texts)
    max_doc_freq = max(len(variants) / 2, 1)
    dedup_keys = [
        max(texts, key=lambda text: doc_freq[text] <= max_doc_freq, default="")
        for texts in page_texts
    ]
    return (
        pa.array(dedup_keys, pa.large_string()).dictionary_encode().indices.to_numpy()
    )


class _TokenStream:
    """Concatenated page tokens. A unique separator follows each page so that repeats cannot span pages."""

    def __init__(self, pages: Sequence[list[Block]], rule: TemplateRule):
        self.blocks = [block for page in pages for block in page]
        self.rule = rule
        texts = pa.array(
            [f"<{block.tag}> {block.text}" for block in self.blocks], pa.large_string()
        )
        block_tokens = pc.split_pattern(texts, " ")
        encoded = block_tokens.flatten().dictionary_encode()
        self.words = encoded.dictionary
        self.offsets = block_tokens.offsets.to_numpy()
        page_ends = self.offsets[np.cumsum([len(page) for page in pages])]
        page_ids = np.arange(len(pages))
        self.tokens = np.insert(
            encoded.indices.to_numpy(), page_ends, len(self.words) + page_ids
        )
        self.page_of = np.repeat(page_ids, np.diff(page_ends, prepend=0) + 1)
        self.separators = page_ends + page_ids

    def grams(self) -> tuple[np.ndarray, np.ndarray]:
        """Return, per token, the hash of the ``repeat_tokens``-gram starting there and whether it fits in the page."""
        ngram_size = self.rule.repeat_tokens
        token_hashes = (
            np.append(_hash_texts(self.words), 0)
            .view(np.uint64)
            .take(self.tokens, mode="clip")
        )
        hashes = np.zeros(len(token_hashes), np.uint64)
        for offset in range(ngram_size):
            hashes = (hashes ^ hashes >> np.uint64(32)) * _HASH_MULTIPLIER + np.roll(
                token_hashes, -offset
            )
        return (
            hashes.view(np.int64),
            np.arange(len(token_hashes)) + ngram_size <= self.separators[self.page_of],
        )

    def judge(
        self, page_counts: np.ndarray, n_stories: int
    ) -> tuple[list[bool], list[bool]]:
        """Compute each block's ``repeated`` and ``everywhere`` flags from the per-token page counts."""
        page_counts, block_sizes = np.delete(page_counts, self.separators), np.diff(
            self.offsets
        )

        def flag_covered_blocks(min_pages: float | np.ndarray) -> list[bool]:
            repeated = page_counts >= np.maximum(min_pages, 2)
            return (
                np.add.reduceat(repeated, self.offsets[:-1], dtype=int)
                >= self.rule.covered_share * block_sizes
            ).tolist()

        in_article = np.repeat(
            [block.zone is Zone.ARTICLE for block in self.blocks], block_sizes
        )
        sitewide_threshold = (
            self.rule.article_page_share * n_stories
            + self.rule.mark_weight * in_article
        )
        return flag_covered_blocks(
            self.rule.page_share * n_stories
        ), flag_covered_blocks(sitewide_threshold)


def _classify_blocks(
    pages: Sequence[list[Block]], story_ids: np.ndarray, rule: TemplateRule
) -> list[_ClassifiedBlock]:
    """Return all blocks in page order, with repeat flags computed from a suffix array of their tokens."""
    if story_ids[-1] == 0:
        return [
            _ClassifiedBlock(block, False, False) for page in pages for block in page
        ]
    stream = _TokenStream(pages, rule)
    page_counts = compute_repeat_page_counts(
        stream.tokens, story_ids[stream.page_of], rule.repeat_tokens
    )
    return list(
        map(
            _ClassifiedBlock,
            stream.blocks,
            *stream.judge(page_counts, story_ids[-1] + 1),
        )
    )


def _select_article_blocks(
    page: list[_ClassifiedBlock], unique_chars: Counter
) -> list[_ClassifiedBlock]:
    """Select the blocks in the main container's frame, plus titles and comparably sized containers before its end."""
    if not (main_block := _find_main_block(page, unique_chars)):
        return []
    in_article, selected, pending = main_block.zone is Zone.ARTICLE, [], []
    for entry, depth in zip(
        page,
        _common_ancestor_depths([entry.block for entry in page], main_block.container),
    ):
        block = entry.block
        if block.zone is not main_block.zone or block.suspect > depth:
            continue
        if depth >= main_block.frame:
            is_template = (
                entry.everywhere
                if block.container == main_block.container
                else entry.repeated
            )
            if in_article or not (is_template or block.mostly_links):
                selected += [*pending, entry]
                pending = []
        elif block.tag == "h1" and not entry.everywhere:
            pending.append(entry)
        elif (
            entry.is_unique_prose()
            and 4 * unique_chars[block.container] > unique_chars[main_block.container]
        ):
            pending.append(entry)
    # If most of a marked-up article is repeated site-wide, the pages are near-duplicates, so keep all of it.
    is_near_duplicate = (
        sum(
            len(block.text) if sitewide else -len(block.text)
            for block, _, sitewide in selected
        )
        > 0
    )
    return [entry for entry in selected if is_near_duplicate or not entry.everywhere]


def _find_main_block(
    page: list[_ClassifiedBlock], unique_chars: Counter
) -> Block | None:
    """Return a block from the page's main container, or None if there is no candidate.

    Blocks are grouped into regions by markup, and the region with the most weighted unique text is chosen. Within
    it, the main container is the one with the most unique text across the whole host.
    """
    scores = Counter()
    blocks_by_region = defaultdict(list)
    for block, repeated, sitewide in page:
        in_article = block.zone is Zone.ARTICLE
        if (
            block.zone <= Zone.ARTICLE
            and not block.mostly_links
            and (in_article or not sitewide)
        ):
            region = block.zone, block.suspect > 0
            n_unique = (
                0 if sitewide or (repeated and not in_article) else len(block.text)
            )
            scores[region] += (
                (n_unique + 1)
                * _ZONE_WEIGHTS[block.zone]
                * (_SUSPECT_WEIGHT if block.suspect else 1)
            )
            blocks_by_region[region].append(block)
    candidates = blocks_by_region[max(scores, key=scores.get, default=None)]
    return max(
        candidates, key=lambda block: unique_chars[block.container], default=None
    )


def _common_ancestor_depths(blocks: list[Block], container: int) -> list[float]:
    """Return, per block, the depth of the deepest ancestor it shares with any block of the container."""
    depths = [
        inf if block.container == container and block.zone <= Zone.ARTICLE else -1
        for block in blocks
    ]
    for i in range(1, len(blocks)):
        depths[i] = max(depths[i], min(depths[i - 1], blocks[i].common))
    for i in range(len(blocks) - 1, 0, -1):
        depths[i - 1] = max(depths[i - 1], min(depths[i], blocks[i].common))
    return depths


def extract_main_text(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    rule: TemplateRule = TemplateRule(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return one row per page with page_id, url, text, n_chars and template_blocks (the number of repeated blocks).

    ``text`` holds all retained blocks in document order, one per line, and is empty if there are none. Null HTML is
    treated as empty. Pages without a host are grouped as one host. A single-page host has no repeats, so extraction
    relies on markup alone. Duplicate pages and rows are counted once, but each still gets an output row with the full
    article. Empty input returns no rows. ``shard_bytes`` only controls partitioning and does not affect the result.
    """
    configure(pages.sparkSession)
    pages_with_host = pages.select(
        F.col(id_col).alias("page_id"),
        F.col(url_col).cast("string").alias("url"),
        sanitize_text(html_col).alias("html"),
        extract_host(sanitize_text(url_col)).alias("host"),
    )
    host_bytes = F.sum(F.octet_length("html") + _PAGE_BYTES)
    n_shards = F.least(
        F.ceil(host_bytes / shard_bytes), F.floor(F.count("*") / _SHARD_PAGES)
    )
    host_stats = materialize(
        pages_with_host.groupBy("host").agg(
            host_bytes.alias("size"), n_shards.alias("shards")
        )
    )
    large_hosts = materialize_for_join(host_stats.where("shards > 1").drop("size"))
    unsharded_bytes, sharded_bytes = host_stats.selectExpr(
        "sum(IF(shards > 1, 0, size))", "sum(IF(shards > 1, size, 0))"
    ).first()

    def get_num_partitions(html_bytes: int | None) -> int:
        return max(
            ceil((html_bytes or 0) / TASK_BYTES),
            pages.sparkSession.sparkContext.defaultParallelism,
        )

    def extract_from_host(host_pages: pa.Table) -> pa.Table:
        results = extract_host_texts(
            [parse_blocks(html) for html in host_pages["html"].to_pylist()], rule
        )
        return pa.table(
            {
                "page_id": host_pages["page_id"],
                "url": host_pages["url"],
                **_to_result_columns(results),
            }
        )

    schema = StructType(
        [*pages_with_host.schema[:2], *StructType.fromDDL(_RESULT_SCHEMA)]
    )
    unsharded = pages_with_host.join(large_hosts, "host", "left_anti").repartition(
        get_num_partitions(unsharded_bytes), "host"
    )
    extracted = unsharded.groupBy("host").applyInArrow(extract_from_host, schema)
    if not sharded_bytes:
        return extracted
    sharded = pages_with_host.join(large_hosts, "host").withColumn(
        "shard", F.pmod(F.xxhash64("page_id", "url"), F.col("shards"))
    )
    return extracted.union(
        _extract_from_shards(
            _parse_into_shards(sharded, get_num_partitions(sharded_bytes)), rule, schema
        )
    )


def _to_result_columns(results: list[tuple[str, int]]) -> dict:
    texts, template_blocks = zip(*results)
    return {
        "text": texts,
        "n_chars": [len(text) for text in texts],
        "template_blocks": template_blocks,
    }


def _hash_texts(texts: pa.Array) -> np.ndarray:
    encoded = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(texts)).view(
        np.int64
    )


def _serialize_pages(pages: list[list[Block]]) -> bytes:
    data = json.dumps(pages, ensure_ascii=False, separators=(",", ":")).encode()
    return len(data).to_bytes(8) + pa.Codec("zstd", 3).compress(data, asbytes=True)


def _deserialize_pages(serialized: pa.Scalar) -> list[list[Block]]:
    data, zones = serialized.as_py(), list(Zone)
    return [
        [
            Block(text, tag, zones[zone], *other_fields)
            for text, tag, zone, *other_fields in page
        ]
        for page in json.loads(
            pa.decompress(data[8:], int.from_bytes(data[:8]), "zstd", asbytes=True)
        )
    ]


def _parse_into_shards(sharded_pages: DataFrame, num_partitions: int) -> DataFrame:
    """Parse pages into one row per shard, with serialized blocks and arrays of page IDs, URLs and content hashes."""

    def parse_batch(htmls: pa.Array) -> list[bytes]:
        return [_serialize_pages([parse_blocks(html)]) for html in htmls.to_pylist()]

    def build_shard_row(shard: pa.Table) -> pa.Table:
        pages = [
            page
            for serialized in shard["blocks"]
            for page in _deserialize_pages(serialized)
        ]
        page_cols = {name: shard[name].combine_chunks() for name in ("page_id", "url")}
        page_texts = pa.array(
            list(map(_get_candidate_texts, pages)), pa.list_(pa.large_string())
        )
        page_cols["content"] = pa.ListArray.from_arrays(
            page_texts.offsets, _hash_texts(page_texts.values)
        )
        array_cols = {
            name: pa.ListArray.from_arrays([0, len(pages)], values)
            for name, values in page_cols.items()
        }
        return pa.table(
            {
                "host": shard["host"][:1],
                "shard": shard["shard"][:1],
                **array_cols,
                "blocks": [_serialize_pages(pages)],
            }
        )

    id_field = StructField(
        "page_id", ArrayType(sharded_pages.schema["page_id"].dataType)
    )
    other_fields = StructType.fromDDL(
        "url array<string>, content array<array<long>>, blocks binary"
    )
    return materialize(
        sharded_pages.select(
            *_SHARD_KEY_COLS,
            "page_id",
            "url",
            map_texts(F.col("html"), parse_batch, "binary").alias("blocks"),
        )
        .repartition(num_partitions, *_SHARD_KEY_COLS)
        .groupBy(*_SHARD_KEY_COLS)
        .applyInArrow(
            build_shard_row,
            StructType(
                [*sharded_pages.select(_SHARD_KEY_COLS).schema, id_field, *other_fields]
            ),
        )
    )


def _map_shards(
    shards: DataFrame, func: Callable[[dict[str, pa.Scalar]], dict], schema: StructType
) -> DataFrame:
    """Apply ``func`` to each shard and prepend the host and shard keys to the columns it returns."""
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx in range(len(batch)):
                shard = {name: batch[name][row_idx] for name in batch.schema.names}
                table = pa.table(func(shard), arrow_schema)
                for col_idx, name in enumerate(_SHARD_KEY_COLS):
                    table = table.add_column(
                        col_idx, name, pa.repeat(shard[name], len(table))
                    )
                yield from table.to_batches()

    return shards.mapInArrow(
        map_batches, StructType([*shards.select(_SHARD_KEY_COLS).schema, *schema])
    )


def _extract_from_shards(
    shards: DataFrame, rule: TemplateRule, schema: StructType
) -> DataFrame:
    """Compute the same result as ``extract_host_texts`` by aggregating counts across each host's shards."""

    def classify_shard(shard: dict[str, pa.Scalar]) -> dict:
        stream = _TokenStream(_deserialize_pages(shard["blocks"]), rule)
        gram_counts = np.zeros(len(stream.tokens), np.int64)
        if shard["grams"].is_valid:
            starts, gram_idx = _find_gram_occurrences(stream, shard["grams"].values)
            gram_counts[starts] = shard["counts"].values.to_numpy()[gram_idx]
        repeated, sitewide = stream.judge(
            _sliding_max(gram_counts, rule.repeat_tokens), shard["n_stories"].as_py()
        )
        unique_chars = _count_unique_chars(
            list(map(_ClassifiedBlock, stream.blocks, repeated, sitewide))
        )
        containers = {
            block.container for block in stream.blocks if block.zone <= Zone.ARTICLE
        }
        sizes = [
            (str(container), unique_chars[container]) for container in containers | {0}
        ]
        return {"repeated": [repeated], "everywhere": [sitewide], "sizes": [sizes]}

    def extract_shard_texts(shard: dict[str, pa.Scalar]) -> dict:
        pages = _deserialize_pages(shard["blocks"])
        classified_blocks = map(
            _ClassifiedBlock,
            chain.from_iterable(pages),
            shard["repeated"].as_py(),
            shard["everywhere"].as_py(),
        )
        unique_chars = Counter(
            {int(size["container"]): size["chars"] for size in shard["sizes"].as_py()}
        )
        results = _assemble_texts(
            [list(islice(classified_blocks, len(page))) for page in pages], unique_chars
        )
        return {
            "page_id": shard["page_id"].values,
            "url": shard["url"].values,
            **_to_result_columns(results),
        }

    stories = _assign_host_stories(shards)
    blocks = shards.select(*_SHARD_KEY_COLS, "blocks")
    story_counts = materialize_for_join(
        aggregate_by_key(stories, ["host"], "count(DISTINCT story) AS n_stories")
    )
    repeats = materialize_for_join(
        _find_host_repeats(blocks, stories, story_counts, rule)
    )
    classified_ddl = "repeated array<boolean>, everywhere array<boolean>, sizes array<struct<container: string, chars: long>>"
    blocks_with_repeats = blocks.join(story_counts, "host").join(
        repeats, "host", "left"
    )
    classified = materialize(
        _map_shards(
            blocks_with_repeats, classify_shard, StructType.fromDDL(classified_ddl)
        )
    )

    sizes, join_keys = classified.selectExpr(*_SHARD_KEY_COLS, "inline(sizes)"), [
        "host",
        "container",
    ]
    sizes = join_skewed(
        sizes.drop("chars"),
        aggregate_by_key(sizes, join_keys, "sum(chars) AS chars"),
        join_keys,
        "inner",
    )
    sizes = aggregate_by_key(
        sizes, _SHARD_KEY_COLS, "collect_list(struct(container, chars)) AS sizes"
    )
    shard_metadata = materialize_for_join(
        classified.drop("sizes").join(sizes, _SHARD_KEY_COLS).join(story_counts, "host")
    )
    return _map_shards(
        shards.drop("content").join(shard_metadata, _SHARD_KEY_COLS),
        extract_shard_texts,
        schema,
    ).drop(*_SHARD_KEY_COLS)


def _assign_host_stories(shards: DataFrame) -> DataFrame:
    """Assign each page a story as ``_assign_story_ids`` does, and flag stories that span shards as ``scattered``."""
    pages = shards.selectExpr(
        *_SHARD_KEY_COLS, "posexplode(content) AS (page, content)"
    )
    variants = pages.select("host", "content").distinct()
    doc_freq = aggregate_by_key(
        variants.selectExpr("host", "explode(content) AS text"),
        ["host", "text"],
        "count(*) AS n",
    )
    doc_freq = join_skewed(
        doc_freq.where("n > 1"),
        aggregate_by_key(variants, ["host"], "count(*) AS variants"),
        ["host"],
        "inner",
    )
    common_texts = aggregate_by_key(
        doc_freq.where("2 * n > variants"), ["host"], "collect_list(text) AS common"
    )
    story_expr = (
        "coalesce(get(array_except(content, common), 0), get(content, 0), 0) AS story"
    )
    stories = materialize(
        pages.join(materialize_for_join(common_texts), "host", "left").selectExpr(
            *_SHARD_KEY_COLS, "page", story_expr
        )
    )
    cross_shard = aggregate_by_key(
        stories, ["host", "story"], "min(shard) < max(shard) AS scattered"
    ).where("scattered")
    return stories.join(
        materialize_for_join(cross_shard), ["host", "story"], "left"
    ).fillna({"scattered": False})


def _find_gram_occurrences(
    stream: _TokenStream, grams: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position of each matching n-gram in the stream, and its index in ``grams``."""
    hashes, fits_in_page = stream.grams()
    gram_idx = pc.index_in(hashes, grams).fill_null(-1).to_numpy()
    starts = np.flatnonzero(fits_in_page & (gram_idx >= 0))
    return starts, gram_idx[starts].astype(np.int64)


def _get_shard_stories(shard: dict[str, pa.Scalar]) -> list[np.ndarray]:
    return [
        shard["stories"].values.field(name).to_numpy(zero_copy_only=False)
        for name in ("story", "scattered")
    ]


def _emit_candidate_grams(shard: dict[str, pa.Scalar], rule: TemplateRule) -> dict:
    """Emit n-grams whose shard-local story count exceeds the slack, along with the excess.

    All n-grams of cross-shard stories are also emitted, each with its story ID.
    """
    pages, (story_ids, is_cross_shard) = _deserialize_pages(
        shard["blocks"]
    ), _get_shard_stories(shard)
    page_order = np.argsort(story_ids)
    stream = _TokenStream([pages[i] for i in page_order], rule)
    (hashes, fits_in_page), (order, ranks) = stream.grams(), build_suffix_array(
        stream.tokens, rule.repeat_tokens
    )
    page_ids = page_order[stream.page_of]
    is_new_story = (
        np.diff(ranks[order], prepend=-1)
        | np.diff(story_ids[page_ids[order]], prepend=0)
    ) != 0
    starts = order[is_new_story & fits_in_page[order]]
    local_starts = starts[~is_cross_shard[page_ids[starts]]]
    cross_shard_starts = starts[is_cross_shard[page_ids[starts]]]
    group_offsets = np.flatnonzero(np.diff(ranks[local_starts], prepend=-1))
    excess = np.diff(group_offsets, append=len(local_starts)) - shard["slack"].as_py()
    local_starts = local_starts[group_offsets[excess > 0]]
    excess = excess[excess > 0]
    return {
        "gram": hashes[np.append(local_starts, cross_shard_starts)],
        "story": pa.concat_arrays(
            [
                pa.nulls(len(local_starts), pa.int64()),
                pa.array(story_ids[page_ids[cross_shard_starts]]),
            ]
        ),
        "excess": np.append(excess, np.zeros_like(cross_shard_starts)),
    }


def _count_grams(shard: dict[str, pa.Scalar], rule: TemplateRule) -> dict:
    """Count the shard-local stories that contain each candidate n-gram, including counts of one."""
    stream, (story_ids, is_cross_shard) = _TokenStream(
        _deserialize_pages(shard["blocks"]), rule
    ), _get_shard_stories(shard)
    starts, gram_idx = _find_gram_occurrences(stream, shard["grams"].values)
    page_ids = stream.page_of[starts]
    story_idx = np.unique(story_ids, return_inverse=True)[1]
    pairs = np.unique(
        (gram_idx * len(story_ids) + story_idx[page_ids])[~is_cross_shard[page_ids]]
    )
    gram_idx, counts = np.unique(pairs // len(story_ids), return_counts=True)
    return {"gram": shard["grams"].values.take(gram_idx), "n": counts}


def _find_host_repeats(
    blocks: DataFrame, stories: DataFrame, story_counts: DataFrame, rule: TemplateRule
) -> DataFrame:
    """Return, per host, the ``grams`` that meet the repeat threshold and their exact story ``counts``.

    Nearly all n-grams are rare, and shuffling them all would move several times the size of the pages. In the first
    pass, each shard therefore reports only counts above its slack. N-grams that miss the threshold even after adding
    the slack of all shards are pruned, and the second pass counts the rest exactly in every shard. Cross-shard
    stories are counted separately, once each.
    """
    min_stories = F.greatest(
        F.col("n_stories") * min(rule.page_share, rule.article_page_share), F.lit(2)
    )
    shards = aggregate_by_key(
        stories,
        _SHARD_KEY_COLS,
        "sort_array(collect_list(struct(page, story, scattered))) AS stories",
        "size(collect_set(IF(scattered, NULL, story))) AS own",
    )
    slack = F.floor(_SLACK * min_stories * F.col("own") / F.col("n_stories")).alias(
        "slack"
    )
    shards = materialize_for_join(
        shards.join(story_counts, "host").select(*_SHARD_KEY_COLS, "stories", slack)
    )
    blocks = blocks.join(shards, _SHARD_KEY_COLS)
    gram_keys = ["host", "gram"]

    candidate_schema = StructType.fromDDL("gram long, story long, excess long")
    shard_candidates = _map_shards(
        blocks, partial(_emit_candidate_grams, rule=rule), candidate_schema
    )
    candidates = materialize(
        aggregate_by_key(
            shard_candidates,
            gram_keys,
            "sum(excess) AS excess",
            "count(DISTINCT story) AS n",
        )
        .join(
            materialize_for_join(
                aggregate_by_key(shards, ["host"], "sum(slack) AS slack").join(
                    story_counts, "host"
                )
            ),
            "host",
        )
        .where(F.expr("excess + n + slack") >= min_stories)
        .select(*gram_keys, "n")
    )
    host_candidates = materialize_for_join(
        aggregate_by_key(candidates, ["host"], "collect_list(gram) AS grams")
    )
    count_schema = StructType.fromDDL("gram long, n long")
    partial_counts = _map_shards(
        blocks.join(host_candidates, "host"),
        partial(_count_grams, rule=rule),
        count_schema,
    ).drop("shard")
    gram_counts = aggregate_by_key(
        partial_counts.unionByName(candidates), gram_keys, "sum(n) AS n"
    )
    repeats = gram_counts.join(story_counts, "host").where(F.col("n") >= min_stories)
    return aggregate_by_key(
        repeats, ["host"], "collect_list(struct(gram, n)) AS repeats"
    ).selectExpr("host", "repeats.gram AS grams", "repeats.n AS counts")
