"""Remove near-duplicate lines with an exact set-similarity join built from native DataFrame operations.

The join follows PPJoin (Xiao, Wang, Lin and Yu, WWW 2008):

1. Drop exact duplicates, keeping the first occurrence, and estimate word frequencies with a fixed-size sketch.
2. Convert each line to its set of words, sorted by ascending frequency.
3. Store and join only the set prefixes, since similar sets must share a word within their prefixes.
4. Apply a coarse length filter through the join key, and the exact length filter, the positional filter and a bitmap
   filter (Sandes, Teodoro and Melo, 2020) through the join condition. None of them produces false negatives.
5. Verify the remaining candidate pairs on their full sets, and remove the later line of each match.

A long line would saturate any bitmap, so its words are hash-partitioned into parts, which are joined instead. This
loses no matches, because two similar sets are at least as similar in one of their parts.

One match is enough to remove a line. Lines in a large bucket of similar lines are therefore first compared with only
its earliest few members, the leaders. Lines resolved as duplicates this way are never paired with each other.

Throughout this module, ``least`` is the Jaccard similarity threshold as a fraction.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_max,
    array_size,
    arrays_zip,
    bit_count,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    explode_outer,
    flatten,
    get,
    greatest,
    inline,
    lit,
    log2,
    ltrim,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_replace,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from docklake.llm.frames import (
    unique_column_name,
    document_key,
    join_on_document_key,
    prompt_shuffle_cleanup,
)
from docklake.operators.joins import with_join_hint, lookup_side, splittable
from docklake.sources.scratch import materialize, working_folder

LEADERS_PER_BUCKET = 4
MIN_WORDS_PER_LANE = 2_000

# A truncated join key reduces shuffle size. Collisions can only add candidates.
_KEY_BITS = 40
# Approximate number of words that one and two 64-bit bitmaps can distinguish, respectively.
_SINGLE_BITMAP_WORDS = 64
_WORDS_PER_PART = 180
# Lines share a bucket if this many words match, starting a quarter or half of the way through their sorted sets.
_BUCKET_KEY_WORDS = 3

_BIT_MASKS = [2**bit for bit in range(63)] + [-(2**63)]
_OTHER_WHITESPACE = "\t\v\f\r"
_LINE_KEY = ["doc", "version", "line_no"]
_DIGEST_COLUMNS = ["digest", "second_digest"]
_PARQUET_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
}


def deduplicate_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove each line whose word set has a Jaccard similarity of at least ``threshold`` with an earlier line.

    Lines are split on ``\\n`` and words on ASCII whitespace; matching is case-sensitive. Lines are ordered by document
    id and then line number, and an earlier line counts even if it is itself removed. Every input row is returned
    with its text rewritten and a ``removed_lines`` column of zero-based line numbers.

    Blank lines are always kept, null text stays null, and a text with all its lines removed becomes empty.
    Texts and lines are never truncated. Null ids sort first. Rows with the same id and text are treated as one
    document and get the same result; different texts with the same id are ordered by their hash.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    least = Fraction(threshold).limit_denominator(10_000)
    texts = docs.select(
        *document_key(id_column, text_column),
        col(text_column).cast("string").alias("text"),
    )
    with working_folder(
        docs.sparkSession, "lines"
    ) as scratch_dir, prompt_shuffle_cleanup(docs.sparkSession):
        with working_folder(docs.sparkSession, "digests") as digest_dir:
            exact_duplicates = materialize(
                _collect_line_numbers(_find_exact_duplicates(texts, digest_dir)),
                scratch_dir,
            )
        unique_lines = _get_remaining_lines(texts, with_join_hint(exact_duplicates))
        sketch = _WordFrequencySketch.count(unique_lines)
        signatures = materialize(
            _build_signatures(unique_lines, sketch, least),
            scratch_dir,
            _PARQUET_WRITE_OPTIONS,
        )
        lines = signatures.filter("part = 0")

        leader_pairs = _find_leader_pairs(lines, least, scratch_dir)
        resolved = materialize(
            _find_verified_duplicates(leader_pairs, lines, texts, least, scratch_dir),
            scratch_dir,
        )
        flagged = signatures.join(
            with_join_hint(resolved.select("line", lit(False).alias("open"))),
            "line",
            "left",
        )
        prefix_pairs = _find_prefix_pairs(flagged.fillna({"open": True}), sketch, least)
        near_duplicates = resolved.union(
            _find_verified_duplicates(prefix_pairs, lines, texts, least, scratch_dir)
        ).filter("elsewhere")

        removed = exact_duplicates.select(
            "doc", "version", explode("numbers").alias("line_no")
        ).union(near_duplicates.select(_LINE_KEY))
        removed_by_doc = lookup_side(_collect_line_numbers(removed))
    return _drop_lines(docs, removed_by_doc, id_column, text_column)


def _normalize_whitespace(text: str) -> Column:
    """Replace a line's other whitespace with spaces, which are much faster to split on than a character class.

    A byte search takes a quarter of the time of a regex, so the regex runs only on lines that need it.
    """
    has_other_whitespace = array_max(
        array(*(col(text).contains(char) for char in _OTHER_WHITESPACE))
    )
    return when(
        has_other_whitespace, regexp_replace(text, f"[{_OTHER_WHITESPACE}]", " ")
    ).otherwise(col(text))


def _find_exact_duplicates(texts: DataFrame, scratch_dir: str) -> DataFrame:
    """Return the keys of non-blank lines that have the same 128-bit digest as an earlier line."""
    lines = texts.select(
        "doc", "version", posexplode(split("text", "\n")).alias("line_no", "words")
    )
    non_blank = lines.filter(
        (F.ascii("words") > ord(" "))
        | (ltrim("words", lit(f" {_OTHER_WHITESPACE}")) != "")
    )
    digests = (
        xxhash64(lit(seed), "words").alias(name)
        for seed, name in enumerate(_DIGEST_COLUMNS)
    )
    lines = materialize(
        non_blank.select(*_LINE_KEY, *digests), scratch_dir, _PARQUET_WRITE_OPTIONS
    )
    # Unlike min over a struct, count needs no sort, so use it first to narrow down to the few repeated digests.
    repeated_digests = (
        lines.groupBy("digest").count().filter(col("count") > 1).select("digest")
    )
    candidates = materialize(
        lines.join(lookup_side(repeated_digests, scratch_dir), "digest", "semi"),
        scratch_dir,
        _PARQUET_WRITE_OPTIONS,
    )
    first_columns = [f"first_{name}" for name in _LINE_KEY]
    earliest = (
        candidates.groupBy(_DIGEST_COLUMNS)
        .agg(F.min(struct(*_LINE_KEY)).alias("first"))
        .select(*_DIGEST_COLUMNS, "first.*")
    )
    joined = candidates.join(
        lookup_side(earliest.toDF(*_DIGEST_COLUMNS, *first_columns), scratch_dir),
        _DIGEST_COLUMNS,
    )
    first_key = struct(
        *(col(column).alias(name) for column, name in zip(first_columns, _LINE_KEY))
    )
    return joined.filter(struct(*_LINE_KEY) > first_key).select(_LINE_KEY)


def _collect_line_numbers(line_keys: DataFrame) -> DataFrame:
    return line_keys.groupBy("doc", "version").agg(
        sort_array(collect_set("line_no")).alias("numbers")
    )


def _get_remaining_lines(texts: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the whitespace-normalized ``words`` of each line that is not in its document's excluded ``numbers``."""
    split_texts = join_on_document_key(
        texts, excluded, "doc", "text", "left"
    ).withColumn("text", split("text", "\n"))
    all_line_numbers = sequence(lit(0), array_size("text") - 1)
    remaining = split_texts.withColumn(
        "line_no", coalesce(array_except(all_line_numbers, "numbers"), all_line_numbers)
    )
    with_words = remaining.withColumn(
        "words", transform("line_no", lambda line_no: get("text", line_no))
    )
    lines = with_words.select("doc", "version", inline(arrays_zip("line_no", "words")))
    return lines.withColumn("words", _normalize_whitespace("words"))


def _hash_distinct_words(line_column: str) -> Column:
    """Return the 64-bit hashes of the distinct words in a whitespace-normalized line."""
    hashes = transform(split(line_column, " "), lambda word: xxhash64(word))
    return array_except(hashes, array(xxhash64(lit(""))))


def _array_literal(values: Iterable[int], kind: str) -> Column:
    """Build a large array literal, sent to the JVM as a single string that the optimizer constant-folds."""
    return split(lit(",".join(map(str, values))), ",").cast(f"array<{kind}>")


@dataclass(frozen=True)
class _WordFrequencySketch:
    """Approximate word frequencies in hashed counters. Poor estimates affect performance, but never the result."""

    counts: list[int]
    counter_bits: int
    tasks: int

    @classmethod
    def count(cls, lines: DataFrame) -> _WordFrequencySketch:
        """Count the ``words`` of all lines using at least 64 counters per shuffle partition, capped at 4 million."""
        num_partitions = int(
            lines.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        counter_bits = min(max(num_partitions.bit_length() + 6, 16), 22)
        words = lines.select(explode(split("words", " ")).alias("word"))
        counts_df = words.groupBy(
            shiftrightunsigned(xxhash64("word"), 64 - counter_bits).alias("counter")
        ).count()
        entries = collect_list(struct("counter", "count")).alias("all")
        batched_counts = counts_df.groupBy(shiftright("counter", 12)).agg(entries)
        counts = [0] * 2**counter_bits
        for counters, values in batched_counts.select(
            "all.counter", "all.count"
        ).collect():
            for counter, value in zip(counters, values):
                counts[counter] = value
        return cls(counts, counter_bits, num_partitions)

    def tokens(self, hashes: Column) -> Column:
        """Convert hashes to tokens sorted rarest first, replacing the leading counter bits with the counter's rank."""
        shift = 64 - self.counter_bits
        sorted_counters = sorted(range(len(self.counts)), key=self.counts.__getitem__)
        xor_masks = [0] * len(sorted_counters)
        for rank, counter in enumerate(sorted_counters):
            # Longs are signed, so rank 0 must map to the most negative value.
            xor_masks[counter] = (rank ^ counter) - len(xor_masks) // 2
        # Spark prints the whole literal in every plan description, so keep the values short and shift them on use.
        mask_table = _array_literal(xor_masks, "long")

        def to_token(word_hash: Column) -> Column:
            # Spark sorts an array much faster when its elements are non-nullable.
            return shiftleft(
                coalesce(
                    mask_table[shiftrightunsigned(word_hash, shift)], _long_literal(0)
                ),
                shift,
            ).bitwiseXOR(word_hash)

        return sort_array(transform(hashes, to_token))

    def lanes(self, token: Column) -> Column:
        """Return the number of salt values (lanes) for a token, or 0 or null if it is too rare to cause skew."""
        words_per_lane = max(MIN_WORDS_PER_LANE, sum(self.counts) // (10 * self.tasks))
        lane_counts = [
            min(self.tasks, count // words_per_lane)
            for count in self.counts
            if count >= words_per_lane
        ]
        descending_rank = (
            len(self.counts) // 2 - 1 - shiftright(token, 64 - self.counter_bits)
        )
        return get(
            _array_literal(sorted([*lane_counts, 0], reverse=True), "int"),
            descending_rank.cast("int"),
        )


def _build_signatures(
    lines: DataFrame, sketch: _WordFrequencySketch, least: Fraction
) -> DataFrame:
    """Compute the filter inputs for each part of each line: its size, prefix of rarest words and parity bitmaps.

    Every word flips one bit of ``parity``, and half of all words also flip the same bit of ``half_parity``.
    """

    def parity_bitmap(bit_masks: list[int]) -> Column:
        mask_table = _array_literal(bit_masks, "long")
        index_mask = _long_literal(len(bit_masks) - 1)
        return aggregate(
            "tokens",
            _long_literal(0),
            lambda acc, token: acc.bitwiseXOR(mask_table[token.bitwiseAND(index_mask)]),
        )

    def bucket_key(divisor: int) -> Column:
        return xxhash64(
            F.slice("tokens", (size / divisor).cast("int") + 1, _BUCKET_KEY_WORDS)
        )

    size, hashes = F.size("tokens"), col("hashes")
    return (
        lines.select(*_LINE_KEY, _hash_distinct_words("words").alias("hashes"))
        .withColumn(
            "hashes",
            when(F.size(hashes) > _WORDS_PER_PART, sort_array(hashes)).otherwise(
                hashes
            ),
        )
        .withColumn("line", monotonically_increasing_id())
        .select(
            *_LINE_KEY,
            "line",
            posexplode(_split_by_hash_prefix(hashes, least)).alias("part", "hashes"),
        )
        .withColumn("tokens", sketch.tokens(hashes))
        .select(
            *_LINE_KEY,
            "line",
            "part",
            size.alias("size"),
            xxhash64("tokens").alias("set_hash"),
            array(bucket_key(4), bucket_key(2)).alias("families"),
            F.slice("tokens", 1, _prefix_length(size, least)).alias("prefix"),
            parity_bitmap(_BIT_MASKS).alias("parity"),
            when(
                size > _SINGLE_BITMAP_WORDS, parity_bitmap(_BIT_MASKS + [0] * 64)
            ).alias("half_parity"),
        )
    )


def _split_by_hash_prefix(hashes: Column, least: Fraction) -> Column:
    """Partition a sorted set by its leading hash bits, once for each depth that it or a smaller match may use."""
    size = F.size(hashes)
    exponents = sequence(ceil(log2(size)).cast("int"), lit(0))
    strides = transform(
        exponents, lambda exponent: call_function("shiftleft", lit(1), exponent)
    )

    def split_depth(word_count: Column) -> Column:
        return ceil(log2(greatest(word_count / _WORDS_PER_PART, lit(1.0)))).cast("int")

    def count_below(bound: Column) -> Column:
        """Count hashes with ``hash >> 2 < bound`` by binary search. The shift keeps the last bound from overflowing."""

        def advance(index: Column, stride: Column) -> Column:
            return when(
                shiftright(get(hashes, index + stride - 1), 2) < bound, index + stride
            ).otherwise(index)

        return aggregate(strides, lit(0), advance)

    def find_split_offsets(depth: Column) -> Column:
        bounds = sequence(
            _long_literal(-(2**61)),
            _long_literal(2**61),
            call_function("shiftright", _long_literal(2**62), depth),
        )
        return array_distinct(transform(bounds, count_below))

    def split_at_offsets(offsets: Column) -> Column:
        ends = F.slice(offsets, 2, size)
        return transform(
            ends, lambda end, i: F.slice(hashes, offsets[i] + 1, end - offsets[i])
        )

    depths = sequence(split_depth(size * float(least) - 1), split_depth(size))
    parts = flatten(transform(transform(depths, find_split_offsets), split_at_offsets))
    return when(size > _WORDS_PER_PART, parts).when(size > 0, array(hashes))


def _long_literal(value: int) -> Column:
    return lit(value).cast("long")


def _prefix_length(size: Column, overlap_ratio: Fraction) -> Column:
    """Return the prefix length that must intersect any subset holding at least ``overlap_ratio`` of a set's words."""
    scaled_slack = size.cast("long") * (
        overlap_ratio.denominator - overlap_ratio.numerator
    )
    return (
        call_function("div", scaled_slack, lit(overlap_ratio.denominator)).cast("int")
        + 1
    )


def _meets_threshold(overlap: Column, least: Fraction) -> Column:
    """Check whether sets ``a`` and ``b`` meet the threshold with this overlap, using exact integer arithmetic."""
    total_size = col("a.size").cast("long") + col("b.size")
    return (
        overlap.cast("long") * (least.numerator + least.denominator)
        >= total_size * least.numerator
    )


def _bitmap_filter(least: Fraction) -> Column:
    """Filter on an overlap upper bound: each differing parity bit implies a word in only one of ``a`` and ``b``."""
    full_xor, half_xor = (
        col(f"a.{name}").bitwiseXOR(col(f"b.{name}"))
        for name in ("parity", "half_parity")
    )
    half_xor = coalesce(half_xor, _long_literal(0))
    hamming_distance = bit_count(half_xor) + bit_count(full_xor.bitwiseXOR(half_xor))
    return _meets_threshold(
        shiftright(col("a.size") + col("b.size") - hamming_distance, 1), least
    )


def _quick_bitmap_filter(least: Fraction) -> Column:
    """Apply a weaker bitmap filter that cheaply rejects nearly all pairs. ``a`` must be at least as large as ``b``."""
    hamming_distance = bit_count(col("a.parity").bitwiseXOR(col("b.parity")))
    numerator, denominator = (2 * (1 - least) / (1 + least)).as_integer_ratio()
    return hamming_distance * denominator <= col("a.size") * numerator


def _size_class_upper_bound(size: Column, least: Fraction) -> Column:
    """Return the exclusive upper bound of a set's size class. Any larger match is in the same class or the next."""
    class_width = max(1, (math.ceil(1 / least) - 1).bit_length())
    # Adding 0.5 keeps the logarithm away from integers, where rounding errors would matter.
    bits = ceil(log2(size + 0.5) / class_width) * class_width
    return call_function("shiftleft", _long_literal(1), bits.cast("int"))


def _find_leader_pairs(
    lines: DataFrame, least: Fraction, scratch_dir: str
) -> DataFrame:
    """Pair the lines in each large bucket with its earliest lines. Identical sets in it also form their own bucket."""
    lines = lines.withColumn("family", explode("families"))
    lines = lines.select(
        "line", "doc", "size", "parity", "half_parity", "set_hash", "family"
    )
    large_buckets = (
        lines.groupBy("family")
        .count()
        .filter(col("count") > LEADERS_PER_BUCKET)
        .select("family")
    )
    members = lines.join(lookup_side(large_buckets, scratch_dir), "family", "semi")
    members = materialize(
        members.withColumn("family", explode(array("family", "set_hash"))), scratch_dir
    )
    rank = row_number().over(Window.partitionBy("family").orderBy("doc", "line"))
    leaders = splittable(
        members.withColumn("rank", rank).filter(col("rank") <= LEADERS_PER_BUCKET)
    )
    join_condition = (
        (col("a.family") == col("b.family"))
        & (col("a.line") != col("b.line"))
        & _bitmap_filter(least)
    )
    pairs = members.alias("a").join(leaders.alias("b").hint("merge"), join_condition)
    return pairs.select("a.line", "b.line").toDF("one", "other").distinct()


def _find_prefix_pairs(
    signatures: DataFrame, sketch: _WordFrequencySketch, least: Fraction
) -> DataFrame:
    """Return all pairs that pass the filters and whose later line is still unresolved (``open``).

    The larger set ``a`` probes an index of smaller sets ``b``, joining on the size class of ``a``. Each smaller set is
    indexed under its own class and the next, each time with only the prefix needed for the smallest match there.

    Frequent words are salted to avoid skew. Each smaller set gets one positive salt, and unresolved larger sets are
    replicated to all of them. Resolved larger sets get a negative salt, to which only unresolved smaller sets are
    replicated.
    """
    size = col("size").cast("long")
    num_salts = col("lanes")
    line_salt = pmod(F.hash("line"), num_salts) + 1
    probe_salts = when(col("open"), sequence(lit(1), num_salts)).otherwise(
        array(-line_salt)
    )
    index_salts = when(
        col("open"), array_append(sequence(-num_salts, lit(-1)), line_salt)
    ).otherwise(array(line_salt))

    def build_postings(
        sets: DataFrame, larger_size: Column, prefix_length: Column, salts: Column
    ) -> DataFrame:
        prefix_tokens = posexplode(F.slice("prefix", 1, prefix_length)).alias(
            "position", "token"
        )
        salt = explode_outer(when(num_salts > 0, salts)).alias("lane")
        join_key = (
            xxhash64("token", "size_class", "lane")
            .bitwiseAND(2**_KEY_BITS - 1)
            .alias("key")
        )
        position = F.least("position", lit(2**15 - 1))
        packed_fields = (
            shiftleft(size, 16) + shiftleft(position, 1) + col("open").cast("int")
        )
        with_size_class = sets.withColumn(
            "size_class", _size_class_upper_bound(larger_size, least)
        )
        salted = (
            with_size_class.select("*", prefix_tokens)
            .withColumn("lanes", sketch.lanes(col("token")))
            .select("*", salt)
        )
        return salted.select(
            "half_parity",
            "parity",
            join_key,
            "line",
            "doc",
            packed_fields.alias("small"),
        )

    def unpack_fields(side: str) -> Column:
        """Unpack the three small fields, which share one column because each shuffled column costs eight bytes."""
        packed_fields = col(f"{side}.small")
        size = shiftright(packed_fields, 16)
        position = shiftright(packed_fields, 1).bitwiseAND(2**15 - 1)
        fields = (
            size.alias("size"),
            (size - position).alias("rest"),
            (packed_fields.bitwiseAND(1) == 1).alias("open"),
        )
        return struct(f"{side}.*", *fields).alias(side)

    def may_be_duplicate_of(side: str, other_side: str) -> Column:
        return col(f"{side}.open") & coalesce(
            col(f"{side}.doc") >= col(f"{other_side}.doc"), lit(True)
        )

    size_a, size_b = col("a.size"), col("b.size")
    line_a, line_b = col("a.line"), col("b.line")
    is_canonical_pair = (size_a > size_b) & (line_a != line_b) | (size_a == size_b) & (
        line_a > line_b
    )
    length_filter = _meets_threshold(size_b, least)
    positional_filter = _meets_threshold(F.least("a.rest", "b.rest"), least)
    filters = (
        _quick_bitmap_filter(least)
        & is_canonical_pair
        & length_filter
        & positional_filter
        & _bitmap_filter(least)
    )
    probes = build_postings(signatures, size, F.size("prefix"), probe_salts)
    # A larger match requires more overlap, so fewer words can precede the first shared one and the prefix is shorter.
    scaled_slack = size * least.denominator - col("match_size") * least.numerator
    replicated = signatures.withColumn(
        "match_size", explode(array(size, _size_class_upper_bound(size, least)))
    ).filter(scaled_slack >= 0)
    prefix_length = (
        call_function(
            "div", scaled_slack, lit(least.numerator + least.denominator)
        ).cast("int")
        + 1
    )
    index = build_postings(replicated, col("match_size"), prefix_length, index_salts)
    return (
        probes.alias("a")
        .join(index.alias("b").hint("merge"), col("a.key") == col("b.key"))
        .select(unpack_fields("a"), unpack_fields("b"))
        .filter(
            filters & (may_be_duplicate_of("a", "b") | may_be_duplicate_of("b", "a"))
        )
        .select(line_a.alias("one"), line_b.alias("other"))
        .distinct()
    )


def _find_verified_duplicates(
    pairs: DataFrame,
    lines: DataFrame,
    texts: DataFrame,
    least: Fraction,
    scratch_dir: str,
) -> DataFrame:
    """Verify candidate pairs on their full word sets, and return the later line of each match, deduplicated.

    ``elsewhere`` is false for a line that matched only itself in a duplicate input row.
    """
    pairs = materialize(pairs, scratch_dir)
    candidates = lines.join(
        with_join_hint(pairs.select(explode(array("one", "other")).alias("line"))),
        "line",
        "semi",
    )
    candidates_by_doc = candidates.groupBy("doc", "version").agg(
        collect_list(struct("line_no", "line")).alias("wanted")
    )
    candidate_lookup = lookup_side(
        candidates_by_doc.select("doc", "version", "wanted.line_no", "wanted.line"),
        scratch_dir,
    )
    candidate_docs = join_on_document_key(
        texts, candidate_lookup, "doc", "text", "inner"
    ).withColumn("text", split("text", "\n"))
    line_texts = candidate_docs.select(
        "doc", "version", "text", inline(arrays_zip("line_no", "line"))
    )
    line_texts = line_texts.select(
        *_LINE_KEY, "line", get("text", col("line_no")).alias("text")
    ).distinct()
    line_texts = materialize(
        line_texts.withColumn("text", _normalize_whitespace("text")), scratch_dir
    )
    word_hashes = _hash_distinct_words("text").alias("words")
    word_sets = line_texts.select(
        "line", struct(*_LINE_KEY).alias("place"), word_hashes
    ).withColumn("size", F.size("words"))
    later_line = greatest(*(struct(f"{side}.place", f"{side}.line") for side in "ab"))
    return (
        pairs.join(word_sets.alias("a").hint("merge"), col("one") == col("a.line"))
        .join(word_sets.alias("b").hint("merge"), col("other") == col("b.line"))
        .filter(_meets_threshold(F.size(array_intersect("a.words", "b.words")), least))
        .select(
            later_line.alias("later"),
            (col("a.place") != col("b.place")).alias("elsewhere"),
        )
        .select("later.place.*", "later.line", "elsewhere")
        .groupBy(*_LINE_KEY, "line")
        .agg(F.max("elsewhere").alias("elsewhere"))
    )


def _drop_lines(
    docs: DataFrame, removed_by_doc: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    removed_column = unique_column_name(docs, "numbers")
    lines_column = unique_column_name(docs, "lines")
    joined = join_on_document_key(
        docs,
        removed_by_doc.withColumnRenamed("numbers", removed_column),
        id_column,
        text_column,
        "left",
    )
    has_removals = col(removed_column).isNotNull()
    retained_line_numbers = array_except(
        sequence(lit(0), F.size(lines_column) - 1), removed_column
    )
    deduplicated_text = array_join(
        transform(retained_line_numbers, lambda line_no: get(lines_column, line_no)),
        "\n",
    )
    output_columns = {
        text_column: when(has_removals, deduplicated_text).otherwise(col(text_column)),
        "removed_lines": coalesce(removed_column, array().cast("array<int>")),
    }
    with_lines = joined.withColumn(
        lines_column, when(has_removals, split(text_column, "\n"))
    )
    return with_lines.withColumns(output_columns).drop(removed_column, lines_column)
