"""Detect licence texts and notices in documents using patience alignment.

If a match may omit at most k of a template's words, it must contain at least one of any k + 1 of them. The rarest
k + 1 are used as probes. A Spark prefilter selects the templates for which a document contains a probe and enough words
overall, and only those candidate pairs are aligned, around the probes. Both conditions follow from the minimum
coverage, so the prefilter has no false negatives.

The alignment anchors on words that occur exactly once in both the text and the template, keeps the longest chain of
anchors that is ordered on both sides, and repeats this in each gap between anchors. Coverage is the fraction of the
template's words that are aligned.
"""

import json
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscore.functions.barrier import pushdown_barrier
from tillscore.llm.columns import index_array, text_or_empty
from tillscore.llm.license_templates import LicenseTemplate, standard_templates

_WORD_PATTERN = r"[\p{L}\p{N}]+"
_MATCHES_TYPE = "array<struct<license: string, coverage: double, aligned_words: int, start: int, end: int, form: string>>"
_WORD_COUNTS_TYPE = "array<struct<word: string, times: int>>"
_PREFILTERS_TYPE = f"array<struct<counts: {_WORD_COUNTS_TYPE}, marks: array<string>, probes: array<string>, needed: int>>"


class _CompiledTemplate(NamedTuple):
    license: str
    words: list[str]
    marks: set[str]
    counts: Counter[str]
    needed: int
    probes: dict[str, list[int]]
    bits: dict[str, int]
    form: str


class _Match(NamedTuple):
    license: str
    coverage: float
    aligned_words: int
    start: int
    end: int
    form: str


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Return one row per input row: doc_id, the best match's ``license`` and ``coverage``, and all ``matches``.

    ``templates`` defaults to ``standard_templates``. A template matches a window of up to twice its length in which
    its required words (``marks``), if any, and at least ``min_coverage`` of its words are aligned. Case and punctuation
    are ignored. Matches are ranked by number of aligned words, with ties broken by higher coverage, earlier position
    and then template order. When matches overlap, only the best is kept. They are listed best first, with zero-based,
    end-exclusive character offsets. Each includes its template's ``form``, which indicates whether the coverage refers
    to a full text or header, an excerpt or a notice.

    Texts are scanned in full. Rows without a match, including null and empty texts, get a null licence and coverage 0.
    Duplicate rows and rows with a null id are scanned like any other. Other columns are ignored.
    """
    templates = standard_templates() if templates is None else templates
    if not 0 < min_coverage <= 1:
        raise ValueError("min_coverage must be above 0 and at most 1")
    word_counts = Counter(
        word for template in templates for word in _split_words(template.text)
    )
    compiled_templates = [
        _compile_template(template, word_counts, min_coverage) for template in templates
    ]

    @F.arrow_udf(_MATCHES_TYPE)
    def match_templates(texts: pa.Array, candidates: pa.Array) -> pa.Array:
        field_types = (
            pa.string(),
            pa.float64(),
            pa.int32(),
            pa.int32(),
            pa.int32(),
            pa.string(),
        )
        batch_matches = [
            (
                _find_best_matches(
                    text.as_py(), [compiled_templates[index] for index in indices]
                )
                if indices
                else []
            )
            for text, indices in zip(texts, candidates.to_pylist())
        ]
        return pa.array(
            batch_matches, pa.list_(pa.struct(zip(_Match._fields, field_types)))
        )

    words = F.regexp_extract_all(F.lower(text_or_empty()), F.lit(_WORD_PATTERN), 0)
    vocabulary = F.from_json(F.lit(json.dumps(list(word_counts))), "array<string>")
    shared_words = pushdown_barrier(F.array_intersect("words", vocabulary)).alias(
        "held"
    )
    tokenized = docs.select("doc_id", "text", pushdown_barrier(words).alias("words"))
    with_word_stats = tokenized.select(
        "doc_id", "text", F.size("words").alias("size"), shared_words
    )
    candidates = _candidate_templates(F.col("held"), F.col("size"), compiled_templates)
    with_candidates = with_word_stats.select(
        "doc_id", "text", pushdown_barrier(candidates).alias("candidates")
    )
    matches = match_templates(
        F.when(F.size("candidates") > 0, F.col("text")), "candidates"
    )
    best_match = F.get("matches", 0)
    return with_candidates.select(
        "doc_id", pushdown_barrier(matches).alias("matches")
    ).select(
        "doc_id",
        best_match.license.alias("license"),
        F.coalesce(best_match.coverage, F.lit(0.0)).alias("coverage"),
        "matches",
    )


def patience_alignment(
    text: Sequence[str], template: Sequence[str]
) -> list[tuple[int, int]]:
    """Return the (text index, template index) pairs of aligned words, ascending in both sequences."""
    aligned = []
    gaps = [((-1, -1), (len(text), len(template)))]
    while gaps:
        left, right = gaps.pop()
        if anchors := _find_anchors(
            text[left[0] + 1 : right[0]], template[left[1] + 1 : right[1]]
        ):
            anchors = [
                (left[0] + 1 + text_pos, left[1] + 1 + template_pos)
                for text_pos, template_pos in anchors
            ]
            aligned += anchors
            gaps += zip([left, *anchors], [*anchors, right])
    return sorted(aligned)


def _find_anchors(
    text: Sequence[str], template: Sequence[str]
) -> list[tuple[int, int]]:
    """Find the longest ordered chain of words unique on both sides, falling back to an equal last or first word."""
    if not text or not template:
        return []
    text_counts = Counter(text)
    template_counts = Counter(template)
    unique_positions = {
        word: pos
        for pos, word in enumerate(template)
        if template_counts[word] == 1 and text_counts[word] == 1
    }
    if unique_positions:
        return _longest_increasing_subsequence(
            [
                (pos, unique_positions[word])
                for pos, word in enumerate(text)
                if word in unique_positions
            ]
        )
    endpoints = (len(text) - 1, len(template) - 1), (0, 0)
    return [
        (text_pos, template_pos)
        for text_pos, template_pos in endpoints
        if text[text_pos] == template[template_pos]
    ][:1]


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence increasing in the second element, using patience sorting with back-pointers."""
    tails, predecessors = [], {}
    for pair in pairs:
        index = bisect_left(tails, pair[1], key=lambda tail: tail[1])
        predecessors[pair] = tails[index - 1] if index else None
        tails[index : index + 1] = [pair]
    subsequence = [tails[-1]]
    while previous := predecessors[subsequence[-1]]:
        subsequence.append(previous)
    return subsequence[::-1]


def _split_words(text: str) -> list[str]:
    return [word.lower() for word in regex.findall(_WORD_PATTERN, text)]


def _compile_template(
    template: LicenseTemplate, word_counts: Counter[str], min_coverage: float
) -> _CompiledTemplate:
    """Precompute a template's words, minimum aligned word count, probe positions and per-word position bitmasks.

    Probes are the least frequent words across all templates, with ties going to longer words. This choice affects
    performance but not results.
    """
    words = _split_words(template.text)
    required_words = set(_split_words(template.marks))
    if not words or not required_words <= set(words):
        raise ValueError(
            "Every template needs at least one word, and its marks must be words of its text"
        )
    min_aligned = next(
        count
        for count in range(1, len(words) + 1)
        if count / len(words) >= min_coverage
    )
    positions_by_rarity = sorted(
        range(len(words)), key=lambda pos: (word_counts[words[pos]], -len(words[pos]))
    )
    probes, bitmasks = {}, dict.fromkeys(words, 0)
    for pos in positions_by_rarity[: len(words) - min_aligned + 1]:
        probes.setdefault(words[pos], []).append(pos)
    for pos, word in enumerate(words):
        bitmasks[word] |= 1 << pos
    return _CompiledTemplate(
        template.license,
        words,
        required_words,
        Counter(words),
        min_aligned,
        probes,
        bitmasks,
        template.form,
    )


def _candidate_templates(
    doc_words: Column, doc_length: Column, templates: list[_CompiledTemplate]
) -> Column:
    """Return the indices of the templates that a document could match, given its words and total word count."""
    prefilter_specs = [
        {
            "counts": [
                {"word": word, "times": count}
                for word, count in template.counts.items()
            ],
            "marks": sorted(template.marks),
            "probes": list(template.probes),
            "needed": template.needed,
        }
        for template in templates
    ]
    prefilters = F.from_json(F.lit(json.dumps(prefilter_specs)), _PREFILTERS_TYPE)

    def contains_word(word: Column) -> Column:
        return F.array_contains(doc_words, word)

    def can_match(index: Column) -> Column:
        prefilter = prefilters[index]
        has_keywords = F.arrays_overlap(prefilter.probes, doc_words) & F.forall(
            prefilter.marks, contains_word
        )
        counts = F.filter(prefilter.counts, lambda entry: contains_word(entry.word))
        overlap = F.aggregate(counts, F.lit(0), lambda acc, entry: acc + entry.times)
        return (
            (doc_length >= prefilter.needed)
            & has_keywords
            & (overlap >= prefilter.needed)
        )

    return F.filter(index_array(F.size(prefilters)), can_match)


def _find_best_matches(text: str, templates: list[_CompiledTemplate]) -> list[_Match]:
    tokens = list(regex.finditer(_WORD_PATTERN, text))
    words = [token[0].lower() for token in tokens]
    matches = [
        match
        for template in templates
        for region in _find_candidate_regions(words, template)
        for match in _iter_matches(words, region, template)
    ]
    covered_positions, best_matches = set(), []
    for match in sorted(matches, key=_match_sort_key):
        if covered_positions.isdisjoint(span := range(match.start, match.end)):
            covered_positions.update(span)
            best_matches.append(
                match._replace(
                    start=tokens[match.start].start(), end=tokens[match.end - 1].end()
                )
            )
    return best_matches


def _match_sort_key(match: _Match) -> tuple:
    return -match.aligned_words, -match.coverage, match.end, -match.start


def _lcs_length(window: list[str], template: _CompiledTemplate) -> int:
    """Compute the longest common subsequence length (bit-parallel), an upper bound on the length of any alignment."""
    unmatched = full_mask = (1 << len(template.words)) - 1
    for word_mask in filter(None, map(template.bits.get, window)):
        matched = unmatched & word_mask
        unmatched = (unmatched + matched) | (unmatched - matched)
    return len(template.words) - (unmatched & full_mask).bit_count()


def _find_candidate_regions(
    words: list[str], template: _CompiledTemplate
) -> list[range]:
    """Return the word ranges that could contain a match.

    Sliding the window by one word adds at most one alignable word, so it is safe to skip ahead by the shortfall.
    """
    regions = []
    start = 0
    window_size = 2 * len(template.words)
    while start + template.needed <= len(words):
        step = template.needed - _lcs_length(
            words[start : start + window_size], template
        )
        if step <= 0:
            step = template.needed
            region_start = (
                regions.pop().start if regions and start < regions[-1].stop else start
            )
            regions.append(
                range(region_start, min(start + step + window_size, len(words)))
            )
        start += step
    return regions


def _iter_matches(
    words: list[str], region: range, template: _CompiledTemplate
) -> Iterator[_Match]:
    """Yield a template's non-overlapping matches in a region, clipping each window to its gap between earlier ones."""
    boundaries = [region.start, region.stop]
    seen_windows = set()
    for pos, windows in _iter_alignment_candidates(words, region, template):
        # Boundaries alternate between gap start and gap end, so an odd index is inside a gap.
        if (gap_index := bisect_right(boundaries, pos)) % 2:
            new_windows = {
                (max(start, boundaries[gap_index - 1]), min(end, boundaries[gap_index]))
                for start, end in windows
            } - seen_windows
            seen_windows |= new_windows
            if matches := [
                match
                for start, end in new_windows
                if (match := _match_within(words, start, end, template))
            ]:
                best_match = min(matches, key=_match_sort_key)
                boundaries[gap_index:gap_index] = best_match.start, best_match.end
                yield best_match


def _iter_alignment_candidates(
    words: list[str], region: range, template: _CompiledTemplate
) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Yield candidate positions, each with the windows to align around it.

    Probe hits come first, starting with those that most agree on the template's start position. Each gets the
    template's expected span, with and without padding for insertions. Insertions concentrated on one side can exceed
    the padding. If a match may omit k words, it still starts with one of the template's first k + 1, so the fallback is
    a maximum-length window from each occurrence of those words.
    """
    length = len(template.words)
    probe_hits = [
        (pos, pos - offset)
        for pos in region
        for offset in template.probes.get(words[pos], ())
    ]
    votes = Counter(start for _, start in probe_hits)
    for pos, start in sorted(probe_hits, key=lambda hit: -votes[hit[1]]):
        yield pos, [
            (start - padding, start + length + padding) for padding in (0, length // 2)
        ]
    prefix_words = set(template.words[: length - template.needed + 1])
    yield from (
        (pos, [(pos, pos + 2 * length)]) for pos in region if words[pos] in prefix_words
    )


def _match_within(
    words: list[str], start: int, end: int, template: _CompiledTemplate
) -> _Match | None:
    window = words[start:end]
    if (
        not template.marks.issubset(window)
        or (template.counts & Counter(window)).total() < template.needed
    ):
        return None
    aligned = patience_alignment(window, template.words)
    for pairs in (_trim_alignment(aligned), aligned):
        if len(pairs) >= template.needed and template.marks <= {
            template.words[pos] for _, pos in pairs
        }:
            first = start + pairs[0][0]
            last = start + pairs[-1][0]
            return _Match(
                template.license,
                len(pairs) / len(template.words),
                len(pairs),
                first,
                last + 1,
                template.form,
            )
    return None


def _trim_alignment(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Trim the ends of an alignment where mismatches outnumber matches.

    When a licence is missing its start or end, common words in the surrounding text align by chance. Without trimming,
    the match could extend into an adjacent licence and displace it.
    """
    for _ in range(2):
        gap_sizes = (
            (abs(b[0] - a[0]) - 1, abs(b[1] - a[1]) - 1) for a, b in pairwise(pairs)
        )
        scores = list(
            accumulate((1 - max(gap) * all(gap) for gap in gap_sizes), initial=0)
        )[::-1]
        pairs = pairs[::-1][scores.index(max(scores)) :]
    return pairs
