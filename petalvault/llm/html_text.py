"""Extract the main text of web pages using the text density of line blocks."""

from collections import Counter
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from petalvault.functions.columns import named
from petalvault.llm import arrays
from petalvault.llm.corpus import map_texts, to_utf8_bytes
from petalvault.llm.markup import Line, ContentRegion, BoilerplateStripper

_OUT_OF_FOCUS_WEIGHT = 1 / 32


def extract_text(pages: DataFrame, window: int = 3, surge: int = 120) -> DataFrame:
    """Replace the ``html`` column with a ``text`` column computed by :func:`extract_main_text`.

    Null pages and pages with only markup and boilerplate produce empty text. Malformed HTML is
    parsed on a best-effort basis, and long pages are never truncated. Duplicate rows and other
    columns are preserved, but an existing ``text`` column is overwritten. Empty input produces
    empty output.
    """
    other_names = [
        name for name in pages.columns if name.lower() not in ("html", "text")
    ]
    passthrough_cols = [
        named(name).alias(f"other_{i}") for i, name in enumerate(other_names)
    ]

    def extract(page: bytes) -> str:
        return extract_main_text(
            page.decode("utf-8-sig", errors="replace"), window, surge
        )

    html_df = pages.select(*passthrough_cols, to_utf8_bytes("html").alias("text"))
    return map_texts(html_df, partial(map, extract), "text string").toDF(
        *other_names, "text"
    )


def extract_main_text(html: str, window: int = 3, surge: int = 120) -> str:
    """Return the article's text blocks in order, whitespace-normalised and blank-line separated.

    The page is reduced to one line per block, with a blank line for each container boundary between
    consecutive blocks. A line's weight is the length of its non-link text, scaled down if the
    markup declares the article to be elsewhere. Weights are summed over a sliding window of
    ``window`` lines. Each run of positive sums is kept if it reaches the ``surge`` threshold, or
    the page's peak sum if that is lower.

    Some sites wrap the whole page in a form or in a class such as ``sidebar-left``. If nothing else
    reaches the threshold, such a wrapper is included when it has a headline and most of the prose.
    """
    stripper = BoilerplateStripper()
    lines = stripper.lines_of(html)
    runs = _find_positive_runs(_build_slots(lines, window, surge), window)
    has_content = _max_peak(runs) >= surge or any(line.part for line in lines)
    if not has_content and (wrappers := stripper.wrappers()):
        fallback_runs = _find_positive_runs(
            _build_slots(BoilerplateStripper(wrappers).lines_of(html), window, surge),
            window,
        )
        runs = fallback_runs if _max_peak(fallback_runs) >= surge else runs
    threshold = min(surge, _max_peak(runs))
    trimmed_runs = (_trim_run(run, surge) for run in runs if run.peak >= threshold)
    return "\n\n".join(
        slot.line.text for slots in trimmed_runs for slot in slots if slot.line
    )


class _Slot(NamedTuple):
    """One position in the density profile: a weighted line or a blank."""

    line: Line | None = None
    weight: float = 0


class _Run(NamedTuple):
    """A run of positive window sums: its start index (``foot``), slots and peak sum."""

    foot: int
    slots: list[_Slot]
    peak: float

    @property
    def has_headline(self) -> bool:
        return any(slot.line.is_headline for slot in self.slots if slot.line)


def _max_peak(runs: list[_Run]) -> float:
    return max((run.peak for run in runs), default=0)


def _find_positive_runs(slots: list[_Slot], window: int) -> list[_Run]:
    """Return the runs where the sliding-window sum of weights is positive."""
    window_sums = np.convolve([slot.weight for slot in slots] or [0], np.ones(window))
    return [
        _Run(start, slots[start : end - window + 1], window_sums[start:end].max())
        for start, end in zip(*arrays.find_true_runs(window_sums > 0, []), strict=True)
    ]


def _build_slots(lines: list[Line], window: int, surge: int) -> list[_Slot]:
    """Weight the lines and insert blanks.

    A declared region has no blanks inside it and a full window of blanks at each region boundary,
    so runs never cross the boundary.
    """
    focus = _select_focus_region(lines)
    weighted_slots = [_Slot(line, _line_weight(line, focus, surge)) for line in lines]
    slots, prev_region = [], ContentRegion.UNDECLARED
    for slot in _drop_suspected_boilerplate(weighted_slots, window, surge):
        if slot.line.part != prev_region:
            slots += [_Slot()] * window
        elif not prev_region:
            slots += [_Slot()] * min(slot.line.blanks_before, window)
        slots.append(slot)
        prev_region = slot.line.part
    return slots


def _select_focus_region(lines: list[Line]) -> ContentRegion:
    """Return the most specific region that contains prose.

    If it has no headline, prefer a region that has both a headline and more prose.
    """
    prose_chars = Counter()
    headline_regions = {line.part for line in lines if line.is_headline}
    for line in lines:
        prose_chars[line.part] += line.prose_chars
    focus = max(+prose_chars, default=ContentRegion.UNDECLARED)
    candidates = (
        region
        for region in headline_regions
        if prose_chars[region] > prose_chars[focus]
    )
    return focus if focus in headline_regions else max(candidates, default=focus)


def _line_weight(line: Line, focus: ContentRegion, surge: int) -> float:
    """Weight a line by its prose length, scaled down in regions less specific than ``focus``.

    Link-heavy lines outside an article get zero weight. A headline in a declared region gets at
    least ``surge`` unless it is scaled down.
    """
    is_prose = line.part == ContentRegion.ARTICLE or 2 * line.prose_chars > len(
        line.text
    )
    weight = line.prose_chars * is_prose
    if line.part < focus:
        return weight * _OUT_OF_FOCUS_WEIGHT
    return max(weight, surge) if line.part and line.is_headline else weight


def _drop_suspected_boilerplate(
    slots: list[_Slot], window: int, surge: int
) -> list[_Slot]:
    """Drop elements whose name suggests boilerplate.

    An element is kept if it has a headline or reaches the threshold on its own.
    """
    if not any(slot.line.hinted for slot in slots):
        return slots
    threshold = min(surge, max(slot.weight for slot in slots))
    kept_slots = []
    for is_suspected, group in groupby(slots, lambda slot: slot.line.hinted):
        group_slots = list(group)
        if not is_suspected or any(
            run.peak >= threshold or run.has_headline
            for run in _find_positive_runs(group_slots, window)
        ):
            kept_slots += group_slots
    return kept_slots


def _trim_run(run: _Run, surge: int) -> list[_Slot]:
    """Trim low-weight containers adjacent to the main content from both ends of a run.

    A two-line window splits the run into segments, as its sum also drops to zero between sibling
    containers. If the segment with the highest peak has several lines, it is taken to be the
    article's container. Leading and trailing segments are then kept only if they have a headline,
    or reach that peak or twice ``surge``.
    """
    segments = _find_positive_runs(
        [_Slot(line, weight or bool(line)) for line, weight in run.slots], 2
    )
    main_segment = max(segments, key=lambda segment: segment.peak)
    if len(main_segment.slots) == 1:
        return run.slots
    content_segments = [
        segment
        for segment in segments
        if segment.peak >= min(main_segment.peak, 2 * surge) or segment.has_headline
    ]
    return run.slots[
        content_segments[0].foot : content_segments[-1].foot
        + len(content_segments[-1].slots)
    ]
