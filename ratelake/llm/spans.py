"""SQL expressions for finding and replacing text spans. Offsets are in code points; end offsets are exclusive.

Spark resolves a string offset by scanning from the start. These expressions avoid rescanning for every span, so
they stay fast on long texts with many spans.
"""

from ratelake.functions.sql import literal
from ratelake.llm.columns import let

_CONTEXT_CHARS = 48
_PAGE_CHARS = 1024


def find_matches(text: str, pattern: str) -> str:
    """Find the leftmost non-overlapping matches, each with `start`, `end`, `value` and `before`/`after` context."""
    bindings = {
        "gaps": f"split({text}, {literal(pattern)})",
        "ends": _prefix_sums_expr(
            "transform(found, (hit, i) -> length(gaps[i]) + length(hit))"
        ),
    }
    spans = f"""transform(found, (hit, i) -> named_struct(
        'start', ends[i] - length(hit), 'end', ends[i], 'value', hit,
        'before', right(gaps[i], {_CONTEXT_CHARS}), 'after', left(gaps[i + 1], {_CONTEXT_CHARS})))"""
    matches = f"regexp_extract_all({text}, {literal(pattern)}, 0)"
    return let(
        {"found": matches}, f"if(size(found) = 0, array(), {let(bindings, spans)})"
    )


def replace_spans(text: str, spans: str) -> str:
    """Replace each span (`kind`, `start`, `end`) with `[KIND]`. Overlapping spans merge and use the first's kind."""

    def slice_text(start: str, end: str) -> str:
        pages = f"slice(pages, int({start} div {_PAGE_CHARS}) + 1, int(({end} - {start}) div {_PAGE_CHARS}) + 2)"
        return f"substring(array_join({pages}, ''), {start} % {_PAGE_CHARS} + 1, {end} - {start})"

    # With starts and ends sorted independently, gaps between spans occur exactly where an end precedes the next start.
    bindings = {
        "pages": f"regexp_extract_all({text}, '(?s).{{1,{_PAGE_CHARS}}}', 0)",
        "openings": f"sort_array(transform({spans}, span -> struct(span.start, -span.end, span.kind)))",
        "closed": f"concat(array(0), sort_array(transform({spans}, span -> span.end)))",
    }
    segment = (
        f"concat({slice_text('closed[i]', 'span.start')}, '[', upper(span.kind), ']')"
    )
    segments = (
        f"transform(openings, (span, i) -> if(span.start < closed[i], '', {segment}))"
    )
    redacted_text = f"concat(array_join({segments}, ''), substring({text}, element_at(closed, -1) + 1))"
    return f"if(size({spans}) > 0, {let(bindings, redacted_text)}, {text})"


def _prefix_sums_expr(array_expr: str) -> str:
    """Return SQL for an array's prefix sums. Uses blocks of about sqrt(n) because appending to an array copies it."""

    def scan(values: str, initial: str) -> str:
        return f"aggregate({values}, array({initial}), (sums, term) -> concat(sums, array(element_at(sums, -1) + term)))"

    bindings = {
        "terms": array_expr,
        "width": "int(ceil(sqrt(size(terms))))",
        "blocks": "transform(sequence(1, size(terms), width), at -> slice(terms, at, width))",
        "carried": scan(
            "transform(blocks, block -> aggregate(block, 0, (total, term) -> total + term))",
            "0",
        ),
    }
    return let(
        bindings,
        f"flatten(transform(blocks, (block, b) -> slice({scan('block', 'carried[b]')}, 2, width)))",
    )
