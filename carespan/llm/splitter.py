"""Cut text into the pieces that a byte-level BPE merges within.

The split rule of byte-level vocabularies (contractions, runs of letters,
digits, other symbols or white space, with one leading space kept on a run) is
compiled into a deterministic transducer over character classes.  Its
transitions say where a piece starts: before the character just read, before
the one ahead of it, or both.  A text is cut into equal lanes that are run side
by side; the state in which a lane is entered comes from composing the state
maps of the lanes before it, so one very long text is as parallel as many short
ones.
"""

from __future__ import annotations

import functools
import sys
import unicodedata

import numpy as np

# Character classes.  Letters that can follow an apostrophe in a contraction
# have classes of their own.
OTHER, LETTER, STMD, R, V, L, E, NUMBER, SPACE, BLANK, APOSTROPHE, END = range(12)
CLASSES = 12
# Code points this Python knows nothing of; a newer library may know some.
UNASSIGNED = CLASSES
LETTERS = (LETTER, STMD, R, V, L, E)

# States: what the piece being read is made of.  AFTER_* follow an apostrophe
# that starts a piece and the first letter of a two-letter contraction.
(START, IN_LETTERS, IN_NUMBERS, IN_OTHER, IN_SPACES, IN_BLANKS, QUOTED,
 AFTER_R, AFTER_V, AFTER_L) = range(10)
STATES = 10

WHITE_SPACE = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
               0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

HERE, BEFORE = 1, 2  # marks: a piece starts at this character, at the previous one


@functools.cache
def character_classes() -> np.ndarray:
    """The class of every Unicode code point."""
    categories = [unicodedata.category(chr(c)) for c in range(sys.maxunicode + 1)]
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.array([UNASSIGNED if c == "Cn" else kinds.get(c[0], OTHER) for c in categories],
                     dtype=np.uint8)
    table[WHITE_SPACE] = BLANK
    table[ord(" ")] = SPACE
    table[ord("'")] = APOSTROPHE
    for letters, kind in (("stmd", STMD), ("r", R), ("v", V), ("l", L), ("e", E)):
        table[[ord(c) for c in letters]] = kind
    return table


def _step(state: int, kind: int) -> tuple[int, int]:
    """Next state and marks when ``kind`` is read in ``state``."""
    if state in (AFTER_R, AFTER_V, AFTER_L):
        if kind == (L if state == AFTER_L else E):
            return START, 0
        # No contraction: its letter starts a run of letters after all.
        after, marks = _step(IN_LETTERS, kind)
        return after, marks | BEFORE
    if state == QUOTED:
        if kind == STMD:
            return START, 0
        if kind in (R, V, L):
            return {R: AFTER_R, V: AFTER_V, L: AFTER_L}[kind], 0
        state = IN_OTHER
    if kind == END:
        return START, HERE
    if kind in (SPACE, BLANK):
        inside = state in (IN_SPACES, IN_BLANKS)
        return (IN_SPACES if kind == SPACE else IN_BLANKS), (0 if inside else HERE)
    # The last white space before a run is cut off; a plain space joins the run.
    marks = {IN_SPACES: BEFORE, IN_BLANKS: BEFORE | HERE}.get(state, HERE)
    if kind in LETTERS:
        return IN_LETTERS, 0 if state == IN_LETTERS else marks
    if kind == NUMBER:
        return IN_NUMBERS, 0 if state == IN_NUMBERS else marks
    if kind == APOSTROPHE and state not in (IN_OTHER, IN_SPACES):
        return QUOTED, marks
    return IN_OTHER, 0 if state == IN_OTHER else marks


@functools.cache
def transducer() -> tuple[np.ndarray, np.ndarray]:
    """Next state and marks, both indexed by ``state * CLASSES + class``."""
    cells = [_step(state, kind) for state in range(STATES) for kind in range(CLASSES)]
    return (np.array([c[0] for c in cells], dtype=np.intp),
            np.array([c[1] for c in cells], dtype=np.uint8))


def entry_states(lanes: np.ndarray, step: np.ndarray) -> np.ndarray:
    """State in which each lane is entered.

    ``lanes`` holds the classes, one row per step and one column per lane.  The
    map of a lane says for every entering state which state it leaves in.  A
    lane's last few characters nearly always decide that alone; where they do
    not, more of the lane is read.  The maps are then composed by a parallel
    prefix scan.
    """
    steps, count = lanes.shape
    maps = np.broadcast_to(np.arange(STATES)[:, None], (STATES, count)).copy()
    open_lanes, window = np.arange(count), 8
    while len(open_lanes):
        window = min(window, steps)
        own = np.broadcast_to(np.arange(STATES)[:, None], (STATES, len(open_lanes)))
        for row in lanes[steps - window:, open_lanes]:
            own = step[own * CLASSES + row]
        maps[:, open_lanes] = own
        if window == steps:
            break
        open_lanes = open_lanes[(own != own[0]).any(axis=0)]
        window *= 8
    reach = 1
    while reach < count:
        maps[:, reach:] = np.take_along_axis(maps[:, reach:], maps[:, :-reach], axis=0)
        reach *= 2
    return np.concatenate([[START], maps[START, :-1]])


def piece_starts(kinds: np.ndarray, lane_length: int = 1024) -> np.ndarray:
    """Positions at which a piece starts; an END character is a piece of its own."""
    step, marks = transducer()
    size = len(kinds)
    if not size:
        return np.zeros(0, dtype=np.int64)
    length = max(1, min(lane_length, -(-size // 64)))
    count = -(-size // length)
    padded = np.full(count * length, END, dtype=np.intp)
    padded[:size] = kinds
    lanes = np.ascontiguousarray(padded.reshape(count, length).T)
    state = entry_states(lanes, step)
    found = np.empty((length, count), dtype=np.uint8)
    for row, kind in enumerate(lanes):
        cell = state * CLASSES + kind
        found[row] = marks[cell]
        state = step[cell]
    found = np.append(found.T.ravel(), np.uint8(HERE))
    if count * length == size:  # the text ends inside the last piece
        found[size] = marks[state[-1] * CLASSES + END]
    starts = (found[:size] & HERE) | (found[1:size + 1] & BEFORE)
    starts[0] = 1
    return np.flatnonzero(starts)


def split_texts(texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """All pieces of the texts in order, how many each text has, and doubtful texts.

    A text is doubtful if it holds code points that are not assigned in this
    Python's Unicode version; its pieces may differ from the library's.
    """
    joined = "\n".join(texts) + "\n"
    lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    ends = np.cumsum(lengths + 1) - 1
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    kinds = character_classes()[points]
    doubtful = np.flatnonzero(kinds == UNASSIGNED)
    kinds[doubtful] = OTHER
    kinds[ends] = END
    starts = piece_starts(kinds)
    kept = np.ones(len(starts), dtype=bool)
    at_end = np.searchsorted(starts, ends)
    kept[at_end] = False
    stops = np.append(starts[1:], len(joined))[kept].tolist()
    pieces = [joined[a:b] for a, b in zip(starts[kept].tolist(), stops)]
    counts = np.diff(np.concatenate([[-1], at_end])) - 1
    return pieces, counts, np.unique(np.searchsorted(ends, doubtful))
