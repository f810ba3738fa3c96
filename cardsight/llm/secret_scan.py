"""Find and mask credentials in whole texts, all rules in one pass over the bytes.

The rules are compiled once into a single minimal automaton (`automaton.py`), whose
arrays travel with the task. Each text is read once, byte by byte; where a rule's match
ends, a second small automaton walks back to its start, and the rule's own expression,
applied at that position only, settles the exact span. Work and memory are linear in the
text, whatever the number of rules, and no row leaves its partition.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsight.llm.automaton import Automaton, compile_reversed, compile_scanner


@dataclass(frozen=True)
class Rule:
    """Matches of `pattern` whose group `group` has at least `min_length` bytes are secrets.

    Matches are taken leftmost and greedy and never overlap within a rule; one that is too
    short is not reported, but the bytes it covers are used up."""

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0


RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         min_length=12, group=2),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=18),
    Rule("hex", r"[0-9a-f]{8,}", min_length=16),  # a run is taken whole, so 8 only spares a look at short ones
    # Up to the END line; of a key that breaks off before it, the lines of base64 that are there.
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
                        r"(?:[^\x00-]*(?:-{1,4}[^\x00-]+)*-----END [A-Z ]*PRIVATE KEY-----|(?:[\r\n]+[A-Za-z0-9+/=]+)*)"),
    Rule("code_host", r"gh[oprsu]_[A-Za-z0-9]+", min_length=40),
)

SPANS_TYPE = "array<struct<kind:string,start:long,end:long>>"
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


class Scanner:
    """The compiled rules; `find` returns the spans of one text in code points."""

    def __init__(self, rules: tuple[Rule, ...], forward: Automaton, back: list[Automaton]):
        self.rules = rules
        self.exact = [re.compile(r.pattern.encode()) for r in rules]
        self.back = [(a.next.tolist(), a.label.tolist()) for a in back]
        # Each state is the list of its successors, with its label in slot 256.
        states: list[list] = [[] for _ in forward.label]
        for own, row, label in zip(states, forward.next.tolist(), forward.label.tolist()):
            own.extend(states[s] for s in row)
            own.append(label)
        self.start = states[0]

    def find(self, text: str) -> list[tuple[str, int, int]]:
        data = text.encode("utf-8", "surrogatepass")
        state, ends = self.start, []
        for at, byte in enumerate(data + b"\0"):
            state = state[byte]
            if state[256]:  # some rule's match ended before this byte
                ends.append(at)
        used, found = [0] * len(self.rules), []
        for end in ends:
            for k in range(len(self.rules)):
                if end > used[k] and (start := self._begin(k, data, used[k], end)) is not None:
                    match = self.exact[k].match(data, start)
                    used[k] = match.end()
                    if len(match[self.rules[k].group]) >= self.rules[k].min_length:
                        found.append((start, k, match.end()))
        if found and not text.isascii():
            chars = np.concatenate([[0], np.cumsum(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)]).tolist()
            found = [(chars[s], k, chars[e]) for s, k, e in found]
        return [(self.rules[k].kind, s, e) for s, k, e in sorted(found)]

    def _begin(self, k: int, data: bytes, floor: int, end: int) -> int | None:
        """The first position from `floor` on from which rule k matches up to `end`."""
        step, label = self.back[k]
        state, start = 0, None
        for at in range(end - 1, floor - 1, -1):
            state = step[state][data[at]]
            if label[state] < 0:
                break
            if label[state]:
                start = at
        return start


@lru_cache(maxsize=8)
def compile_rules(rules: tuple[Rule, ...]) -> tuple[Automaton, list[Automaton]]:
    return compile_scanner([r.pattern for r in rules]), [compile_reversed(r.pattern) for r in rules]


def secret_spans(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The secrets of a text as array<struct<kind, start, end>>, in order of start, then of
    the rules; offsets count code points and the end is exclusive. A null text has none."""
    automata = compile_rules(rules)
    made: list[Scanner] = []

    @F.arrow_udf(SPANS_TYPE)
    def spans(texts: pa.Array) -> pa.Array:
        if not made:
            made.append(Scanner(rules, *automata))
        rows = ([{"kind": k, "start": s, "end": e} for k, s, e in made[0].find(t.as_py() or "")] for t in texts)
        return pa.array(rows, _ARROW_SPANS)

    return spans(text)


def mask_secrets(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES,
                 mask: str = "[secret]") -> DataFrame:
    """`docs` with every secret in column `text` replaced by `mask`, overlapping spans by one.

    All rows and columns stay; texts without a secret, null ones included, are unchanged."""
    automata = compile_rules(rules)
    made: list[Scanner] = []

    @F.arrow_udf("string")
    def masked(texts: pa.Array) -> pa.Array:
        if not made:
            made.append(Scanner(rules, *automata))
        return pa.array([t and _masked(t, made[0].find(t), mask) for t in texts.to_pylist()], pa.string())

    return docs.withColumn(text, masked(F.col(text)))


def _masked(text: str, spans: list[tuple[str, int, int]], mask: str) -> str:
    parts, at = [], 0
    for _, start, end in spans:
        if start >= at:
            parts += text[at:start], mask
        at = max(at, end)
    return "".join(parts) + text[at:]
