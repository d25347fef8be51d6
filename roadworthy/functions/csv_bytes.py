"""Find record boundaries in a chunk of CSV bytes without reading the preceding chunks.

Whether a line feed ends a record depends on earlier quotes, which may be in another task's byte range. The parser
can only enter a chunk in one of three states, so each chunk is scanned once per state. Chaining the scan results
from the start of the file then determines which one applies.
"""

from dataclasses import dataclass

import numpy as np

# Parser states. A quote only opens a quoted field at FIELD_START. The position right after a closing quote also
# counts as FIELD_START, because a second quote there (an escaped quote) resumes quoting.
FIELD_START, UNQUOTED, QUOTED = STATES = range(3)

# Line content levels: empty, at most a carriage return, or enough to be a record. Levels add up across line fragments.
NOTHING, RETURN_ONLY, FILLED = range(3)

_QUOTE, _COMMA, _LINE_FEED, _RETURN = b'",\n\r'


def find_line_ends(content: bytes, state: int) -> tuple[np.ndarray, int]:
    """Return the offsets of unquoted line feeds and the parser state after the last byte.

    Only odd-length runs of quotes affect quoting. After a comma or line feed, such a run toggles the quoted state.
    Anywhere else it closes a field or is literal text, which resets the state to unquoted. The quoted state is
    therefore the parity of the number of toggles since the last reset.
    """
    data = np.frombuffer(content, np.uint8)
    if not len(data):
        return np.zeros(0, np.intp), state
    run_edges = np.flatnonzero(np.diff(data == _QUOTE, prepend=False, append=False))
    run_starts = run_edges[0::2]
    is_odd = (run_edges[1::2] - run_edges[0::2]) % 2 == 1
    at_field_start = np.where(
        run_starts == 0,
        state == FIELD_START,
        np.isin(data[run_starts - 1], (_COMMA, _LINE_FEED)),
    )
    toggle_counts = np.cumsum(is_odd & at_field_start) + (state == QUOTED)
    toggles_at_reset = np.maximum.accumulate(
        np.where(is_odd & ~at_field_start, toggle_counts, 0)
    )
    in_quotes = np.concatenate(
        [[state == QUOTED], (toggle_counts - toggles_at_reset) % 2 == 1]
    )

    line_feeds = np.flatnonzero(data == _LINE_FEED)
    line_ends = line_feeds[~in_quotes[np.searchsorted(run_starts, line_feeds)]]
    if in_quotes[-1]:
        return line_ends, QUOTED
    ends_with_closing_quote = data[-1] == _QUOTE and (
        in_quotes[-2] or at_field_start[-1]
    )
    return line_ends, (
        FIELD_START
        if ends_with_closing_quote or data[-1] in (_COMMA, _LINE_FEED)
        else UNQUOTED
    )


def measure_content(fragment: bytes) -> int:
    """Return the content level of a line fragment."""
    return NOTHING if not fragment else RETURN_ONLY if fragment == b"\r" else FILLED


@dataclass
class ChunkScan:
    """Result of scanning a chunk, including the final parser ``state``.

    ``first_start`` is the offset after the first line ending, if any. ``head`` is the content level before that line
    ending, ``lines`` counts the complete non-empty lines after it, and ``tail`` is the content level after the last.
    """

    state: int
    first_start: int | None = None
    head: int = NOTHING
    lines: int = 0
    tail: int = NOTHING

    def read(self, offset: int, content: bytes) -> None:
        """Update the scan with the chunk's next bytes, which start at ``offset`` in the file."""
        line_ends, self.state = find_line_ends(content, self.state)
        if not len(line_ends):
            self.tail += measure_content(content)
            return
        line_lengths = np.diff(line_ends) - 1
        last_bytes = np.frombuffer(content, np.uint8)[line_ends[1:] - 1]
        self.lines += int(np.count_nonzero(line_lengths > (last_bytes == _RETURN)))
        first_line_level = self.tail + measure_content(content[: line_ends[0]])
        if self.first_start is None:
            self.first_start, self.head = (
                offset + int(line_ends[0]) + 1,
                first_line_level,
            )
        else:
            self.lines += first_line_level >= FILLED
        self.tail = measure_content(content[line_ends[-1] + 1 :])
