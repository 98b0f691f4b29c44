"""Exact edit similarity threshold checks, short-circuited by cheap bounds where possible."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    call_function,
    concat_ws,
    contains,
    decode,
    encode,
    floor,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    log2,
    octet_length,
    regexp_replace,
    sequence,
    shiftright,
    split,
    substring_index,
    transform,
    when,
    zip_with,
)

from shelfcast.llm.frames import let, let_all

# Up to this length, computing the edit distance directly is cheaper than checking bounds.
_SHORT_LINE_LENGTH = 100
# Above this length, even the affix edit distance costs more than all the upper-bound checks.
_LONG_LINE_LENGTH = 1500
# Affix lengths as multiples of the edit budget. Unrelated text needs over two edits per three
# characters, so the first usually exceeds the budget. The second allows for a shared phrase.
# Neither affects results.
_FIRST_END, _SECOND_END = 1.5, 2.2
_SPARE_CHARACTERS = 6
# At or above this edit budget, one segment lookup per edit is cheaper than the affix edit distance.
_LARGE_EDIT_DISTANCE = 70
_SEGMENT_SIZES = (3, 4, 5, 7, 12, 24, 48, 96)


def max_edit_distance(max_length: Column, min_similarity: float) -> Column:
    """Return the edit budget for two similar lines, given the length of the longer one."""
    return floor((1 - min_similarity) * max_length + 1e-9).cast("int")


def are_similar(
    left: Column, right: Column, min_similarity: float, shared_at: Column | None = None
) -> Column:
    """Check whether two normalised lines have an edit similarity of at least ``min_similarity``.

    Edit distance takes quadratic time, so the common prefix and suffix, which don't affect it, are
    stripped first. Most similar pairs are then accepted by one of two cheap upper bounds: replacing
    the words that differ at each position, or deleting and inserting everything outside a long
    common subsequence. Most dissimilar pairs are rejected by the distance between their prefixes or
    suffixes or, for long lines, by the number of segments of one that are missing from the other.

    For lines that may share only a phrase, ``shared_at`` is its position in ``left``. The affix
    farthest from it is then checked first. This hint does not affect the result.
    """

    def compare_pair(pair: Column) -> Column:
        budget = max_edit_distance(
            greatest(length(pair[0]), length(pair[1])), min_similarity
        )
        prefix_first = None if shared_at is None else shared_at > length(pair[0]) / 2
        stripped_pair = let(
            _strip_common_affix(pair, in_front=True),
            lambda rest: _strip_common_affix(rest, in_front=False),
        )
        return let(
            stripped_pair,
            lambda rest: _is_within_edit_distance(
                rest[0], rest[1], budget, prefix_first
            ),
        )

    # A bound string caches its length, whereas a column's length is recomputed on every use.
    return let(array(left, right), compare_pair)


def _strip_common_affix(pair: Column, in_front: bool) -> Column:
    """Strip the common prefix or suffix of two strings, finding its length by binary search."""
    take_affix, take_rest = (F.left, F.right) if in_front else (F.right, F.left)
    min_length = least(length(pair[0]), length(pair[1]))

    def is_common(size: Column) -> Column:
        return (size <= min_length) & (
            take_affix(pair[0], size) == take_affix(pair[1], size)
        )

    def extend_affix(size: Column, bit: Column) -> Column:
        candidate_size = size + call_function("shiftleft", lit(1), bit)
        return when(is_common(candidate_size), candidate_size).otherwise(size)

    def strip_affix(size: Column) -> Column:
        return transform(pair, lambda line: take_rest(line, length(line) - size))

    bits = sequence(log2(min_length + 1).cast("int"), lit(0))
    return when(
        is_common(lit(1)), aggregate(bits, lit(0), extend_affix, strip_affix)
    ).otherwise(pair)


def _is_within_edit_distance(
    left: Column, right: Column, budget: Column, prefix_first: Column | None
) -> Column:
    max_length = greatest(length(left), length(right))
    total_length = length(left) + length(right)
    trigrams = array(*[let(split(line, " "), _word_trigrams) for line in (left, right)])
    within_budget = call_function("levenshtein", left, right, budget) >= 0
    replacement_fits = _replacement_cost(left, right) <= budget
    upper_bound_fits = replacement_fits | (
        total_length - 2 * let(trigrams, _common_subsequence_length) <= budget
    )

    def affix_exceeds_budget(in_front: Column, multiplier: float) -> Column:
        trim_length = greatest(
            max_length - (multiplier * budget).cast("int") - _SPARE_CHARACTERS, lit(0)
        )
        return _affix_edit_distance(left, right, in_front, trim_length) > budget

    affixes_first = lit(False)
    use_prefix = lit(True)
    if prefix_first is not None:
        affixes_first = max_length <= _LONG_LINE_LENGTH
        use_prefix = prefix_first
    return (
        when(2 * max_length - total_length > budget, False)
        .when(max_length <= budget, True)
        .when(
            (max_length > _SHORT_LINE_LENGTH) & ~affixes_first & upper_bound_fits, True
        )
        .when(max_length <= _FIRST_END * budget + _SPARE_CHARACTERS, within_budget)
        .when(
            (budget >= _LARGE_EDIT_DISTANCE)
            & has_too_many_missing_segments(left, right, budget),
            False,
        )
        .when(affix_exceeds_budget(use_prefix, _FIRST_END), False)
        .when(
            (max_length <= _SHORT_LINE_LENGTH) | (max_length <= _SECOND_END * budget),
            within_budget,
        )
        .when(affix_exceeds_budget(~use_prefix, _SECOND_END), False)
        .when(affixes_first & upper_bound_fits, True)
        .otherwise(within_budget)
    )


def has_too_many_missing_segments(
    left: Column, right: Column, budget: Column
) -> Column:
    """Check if more than ``budget`` consecutive segments of ``left`` are missing from ``right``.

    Each missing segment requires an edit, so this is never true for a pair within the budget. The
    search radius for a segment is limited to the shift that the preceding edits, or the remaining
    ones, could have caused.
    """

    def scan_segments(
        left_bytes: Column, right_bytes: Column, max_edits: Column, length_diff: Column
    ) -> Column:
        sentinel = length(left_bytes) + 2

        def skip_missing_segment(
            pos: Column, right_pos: Column, radius: Column
        ) -> Column:
            def is_missing(size: int) -> Column:
                window = right_bytes.substr(right_pos - radius, 2 * radius + size)
                return ~contains(window, left_bytes.substr(pos, lit(size)))

            min_size, *larger_sizes = _SEGMENT_SIZES
            next_pos = when(is_missing(min_size), pos + min_size).when(
                pos >= sentinel, pos
            )
            for size in larger_sizes:
                next_pos = next_pos.when(is_missing(size), pos + size)
            return next_pos.otherwise(sentinel)

        half = shiftright(max_edits, 1)
        edits_used = sequence(lit(0), half)
        edits_remaining = sequence(max_edits - half - 1, lit(0))
        mid_pos = aggregate(
            edits_used, lit(1), lambda pos, n: skip_missing_segment(pos, pos, n)
        )
        end_pos = aggregate(
            edits_remaining,
            mid_pos,
            lambda pos, n: skip_missing_segment(pos, pos + length_diff, n),
        )
        return (max_edits > 0) & (end_pos < sentinel)

    length_diff = length(right) - length(left)
    return let_all(
        [
            _to_single_byte_chars(left),
            _to_single_byte_chars(right),
            budget,
            length_diff,
        ],
        scan_segments,
    )


def _to_single_byte_chars(line: Column) -> Column:
    """Map each character to its last UTF-8 byte to allow constant-time indexing.

    Collisions between characters can only lower the edit distance.
    """
    utf8 = line.cast("binary")
    last_bytes = regexp_replace(
        decode(utf8, "ISO-8859-1"), r"[\x80-\xFF](?=[\x80-\xBF])", ""
    )
    return when(octet_length(line) == length(line), utf8).otherwise(
        encode(last_bytes, "ISO-8859-1")
    )


def _affix_edit_distance(
    left: Column, right: Column, in_front: Column, trim_length: Column
) -> Column:
    """Return a lower bound on the edit distance by trimming both lines equally at the same end."""
    start = when(in_front, 1).otherwise(trim_length + 1)
    return levenshtein(
        *[line.substr(start, length(line) - trim_length) for line in (left, right)]
    )


def _replacement_cost(left: Column, right: Column) -> Column:
    def word_cost(old: Column, new: Column) -> Column:
        max_length = greatest(length(old), length(new))
        return (
            when(old == new, 0)
            .when(old != new, max_length)
            .otherwise(max_length + len(" "))
        )

    costs = zip_with(split(left, " "), split(right, " "), word_cost)
    return aggregate(costs, lit(0), lambda acc, cost: acc + cost)


def _word_trigrams(words: Column) -> Column:
    return transform(words, lambda _, pos: concat_ws(" ", F.slice(words, pos + 1, 3)))


def _common_subsequence_length(triples: Column) -> Column:
    """Return the length of the common subsequence formed by the first words of shared trigrams.

    Return 0 if the shared trigrams are not in the same order in both lines.
    """

    def compute_length(shared_trigrams: Column) -> Column:
        first_words = transform(
            shared_trigrams, lambda trigram: substring_index(trigram, " ", 1)
        )
        in_order = shared_trigrams == array_intersect(triples[1], triples[0])
        return when(in_order, length(concat_ws(" ", first_words))).otherwise(0)

    return let(array_intersect(triples[0], triples[1]), compute_length)
