"""Personal data in texts: strict patterns, and candidates judged by boosted trees.

Strict patterns with their checks (octets, check digits, number of digits)
always count.  Loose generators propose further, possibly overlapping spans:
addresses written out, numbers without a plus sign or with other separators.
Trees judge each by its format and its surroundings.  They are fitted to a
sample of the documents: positive are candidates on a strict span, and strict
spans rewritten in the ways that only the loose generators find; negative are
candidates whose format rules them out.  Others may well be personal data, so
they teach nothing.  The features leave out what the strict checks test, so
the trees learn what such data looks like when a check cannot help.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.llm.boosting import BoostedTrees, fit_trees
from gaugeworks.llm.sampling import with_sampled_ids
from gaugeworks.llm.words import text_bytes

KINDS = ("email", "ip", "card", "phone")
ROWS_AT_ONCE = 1000

#: Runs that may start an address are taken whole, so each is read once however
#: long it is; only those that go on to fill the group ``rest`` count.
STRICT = {
    "email": re.compile(r"[A-Za-z0-9._%+-]++(?P<rest>@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
    "ip": re.compile(r"[0-9]++(?P<rest>(?:\.[0-9]+){3})?"),
    "card": re.compile(r"[0-9](?P<rest>(?:[\x20-]?[0-9])++)"),
    "phone": re.compile(r"\+[0-9](?P<rest>[\x20().0-9-]+[0-9])"),
}
#: An address ends at a dot before a space and a capitalized word or a number: there the sentence ends.
LOOSE = {
    "email": re.compile(
        r"[\w.%+-]{1,64} ?(?:@|[(\[]at[)\]]) ?[\w-]{1,63}"
        r"(?:(?!\. (?:[A-Z](?![A-Z])|[0-9])) ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z0-9-]{1,63}){1,8}"
    ),
    "ip": re.compile(r"(?<![0-9])[0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3}(?![0-9])"),
    "card": re.compile(r"(?<![0-9])[0-9]{4}(?:[ ./_-]?[0-9]{4}){2}[ ./_-]?[0-9]{1,7}(?![0-9])"),
    "phone": re.compile(r"(?<![0-9])\(?[0-9]{2,4}\)?[ ./-]{1,2}[0-9]{3,4}[ ./-][0-9]{3,4}(?![0-9])"),
}
#: Ways to write the signs of an address, and what may join the groups of a phone number.
ADDRESS_SIGNS = ((" [at] ", " [dot] "), ("[at]", "[dot]"), (" [at] ", "."), ("[at]", "."), (" @ ", "."), (" @", "."))
PHONE_SIGNS = (" ", "-", ".")
#: A price, or someone mentioned at the end of a sentence.
NO_ADDRESS = re.compile(r"[^A-Za-z][0-9]+$| @[\w-]+\. ")
CONTEXT = 24
_AT_OR_DIGIT = np.zeros(256, bool)
_AT_OR_DIGIT[[ord(c) for c in "@([0123456789"]] = True

Span = tuple[int, int, int]  # start, index of the kind, end


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _valid(kind: str, found: str) -> bool:
    if kind == "ip":
        return all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in found.split("."))
    if kind == "card":
        return 12 <= len(d := _digits(found)) <= 19 and _luhn(d)
    return kind == "email" or 9 <= len(_digits(found)) <= 15


def strict_spans(text: str) -> list[Span]:
    """Leftmost matches of each strict pattern that pass its check, by start, then kind."""
    spans = []
    for k, kind in enumerate(KINDS):
        if kind == "email" and "@" not in text or kind == "phone" and "+" not in text:
            continue
        spans += [(m.start(), k, m.end()) for m in STRICT[kind].finditer(text) if m["rest"] and _valid(kind, m[0])]
    return sorted(spans)


def loose_spans(text: str) -> list[Span]:
    """What the high-recall generators propose."""
    return [(m.start(), k, m.end()) for k, kind in enumerate(KINDS) for m in LOOSE[kind].finditer(text)]


def span_features(text: str, span: Span) -> list[float]:
    """Format and context of a candidate, without what the strict checks test."""
    start, kind, end = span
    body, before, after = text[start:end], text[max(0, start - CONTEXT) : start], text[end : end + CONTEXT]
    groups = re.findall("[0-9]+", body)
    return [
        kind,
        len(body),
        sum(map(len, groups)),
        len(groups),
        max(map(len, groups), default=0),
        min(map(len, groups), default=0),
        sum(c.isalpha() for c in body),
        body.count(" "),
        body.count("."),
        body.count(". "),
        body.count("-"),
        body.count("(") + body.count("["),
        float(before[-1:].isalnum()),
        float(before[-1:].isspace() or not before),
        float(after[:1].isalnum()),
        float(after[:1].isspace() or not after),
        sum(c.isdigit() for c in before),
        sum(c.isdigit() for c in after),
        sum(c.isalpha() for c in before),
        sum(not c.isalnum() and not c.isspace() for c in before + after),
    ]


class _Covered:
    """Tells whether a span overlaps one of ``spans``, which come in order of their start."""

    def __init__(self, spans: list[Span]) -> None:
        self.starts = [s[0] for s in spans]
        self.ends = list(accumulate((s[2] for s in spans), max))

    def overlaps(self, span: Span) -> bool:
        before = bisect_left(self.starts, span[2])
        return before > 0 and self.ends[before - 1] > span[0]

    def add(self, span: Span) -> None:
        """Cover a span that overlaps none so far."""
        at = bisect_left(self.starts, span[0])
        self.starts.insert(at, span[0])
        self.ends.insert(at, span[2])


def _rewritten(kind: str, found: str) -> list[str]:
    """A strict span in ways of writing that the strict patterns miss."""
    if kind == "email":
        name, host = found.split("@")
        return [name + at + host.replace(".", dot) for at, dot in ADDRESS_SIGNS]
    if kind == "ip":
        return [found.replace(".", "[.]")]
    if kind == "phone":
        national = re.sub(r"^\+[0-9]{1,3}[ .-]*", "", found)
        return [found[1:], national, *(sign.join(re.findall("[0-9]+", national)) for sign in PHONE_SIGNS)]
    return []


def _judged(text: str, span: Span, longer: _Covered) -> bool | None:
    """What the format of a candidate off strict spans tells: None if it may be personal data or not.

    ``longer`` covers the candidates that a phone number cannot be a part of.
    """
    start, kind, end = span
    body = text[start:end]
    if KINDS[kind] == "card":
        return _valid("card", body)
    if KINDS[kind] == "ip":
        ruled_out = not _valid("ip", body.replace("[.]", "."))
    elif KINDS[kind] == "email":
        ruled_out = bool(NO_ADDRESS.search(body))
    else:
        groups = re.findall("[0-9]+", body)
        in_code = re.search("[A-Za-z_]$", text[max(0, start - 1) : start]) or re.match("(?!x[0-9]|ext)[A-Za-z_]", text[end : end + 3])
        years = all(re.fullmatch("(?:19|20)[0-9]{2}", g) for g in groups)
        ruled_out = bool(in_code) or years or groups[-1] == "000" or longer.overlaps(span)
    return False if ruled_out else None


def known_spans(text: str) -> list[tuple[bool, str, Span]]:
    """Candidates known to be personal data or not, each with the text it stands in."""
    loose, strict = loose_spans(text), strict_spans(text)
    same_kind = [_Covered([s for s in strict if s[1] == k]) for k in range(len(KINDS))]
    longer = _Covered(sorted(s for s in loose if KINDS[s[1]] in ("ip", "card")))
    judged = [(same_kind[s[1]].overlaps(s) or _judged(text, s, longer), text, s) for s in loose]
    known = [(on, where, s) for on, where, s in judged if on is not None]
    for start, kind, end in strict:
        before, after = text[max(0, start - CONTEXT) : start], text[end : end + CONTEXT]
        for other in _rewritten(KINDS[kind], text[start:end]):
            new = before + other + after
            found = [(m.start(), kind, m.end()) for m in LOOSE[KINDS[kind]].finditer(new)]
            known += [(True, new, s) for s in found if s[0] < len(before + other) and s[2] > len(before)]
    return known


def fit_spans(docs: DataFrame, sample_docs: int = 4000, candidates_per_doc: int = 50) -> BoostedTrees | None:
    """Fit the trees to the known candidates of at most ``sample_docs``
    documents (picked by the hash of their doc_id), at most
    ``candidates_per_doc`` of each, drawn evenly, so that a text of nothing
    but numbers does not outweigh the others.  Without any that is personal
    data there is nothing to learn, and no model.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                known = known_spans(text or "")
                few = random.Random(7).sample(known, min(len(known), candidates_per_doc))
                rows += [(key, float(on), span_features(where, s)) for on, where, s in few]
            yield pa.RecordBatch.from_pylist(
                [dict(zip(("doc_id", "on", "x"), r, strict=True)) for r in rows],
                pa.schema([("doc_id", pa.int64()), ("on", pa.float64()), ("x", pa.list_(pa.float64()))]),
            )

    few = with_sampled_ids(docs.select("doc_id", "text"), docs.select("doc_id"), sample_docs)
    rows = few.mapInArrow(describe, "doc_id bigint, on double, x array<double>").toArrow()
    rows = sorted(zip(*(c.to_pylist() for c in rows.columns), strict=True))
    # Documents alike would put the same candidate of each among the rows kept for calibration.
    random.Random(7).shuffle(rows)
    y = np.array([r[1] for r in rows])
    if not y.any():
        return None
    return fit_trees(np.array([r[2] for r in rows]), y)


def all_spans(text: str, model: BoostedTrees | None, least_probability: float) -> tuple[list[Span], list[Span]]:
    """The strict spans, and these with the candidates that the trees accept.

    Of overlapping accepted candidates the likeliest stays; strict spans
    always stay.
    """
    strict = strict_spans(text)
    covered = _Covered(strict)
    open_spans = [s for s in loose_spans(text) if not covered.overlaps(s)] if model else []
    if not open_spans:
        return strict, strict
    chance = model.probability(np.array([span_features(text, s) for s in open_spans]))
    taken: list[Span] = []
    covered = _Covered([])
    for p, span in sorted(zip((-chance).tolist(), open_spans, strict=True)):
        if -p >= least_probability and not covered.overlaps(span):
            taken.append(span)
            covered.add(span)
    return strict, sorted(strict + taken)


def redacted(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by its kind in brackets; overlapping spans count as one."""
    parts, at = [], 0
    for start, kind, end in spans:
        if start >= at:
            parts += [text[at:start], f"[{KINDS[kind]}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def find_personal_data(docs: DataFrame, model: BoostedTrees | None, least_probability: float = 0.9) -> DataFrame:
    """Every document with its spans of personal data and its redacted text.

    ``docs`` needs ``text``; its other columns stay, except those named like
    an added one: ``base_spans`` and ``spans`` (arrays of ``kind:start:end``
    in code points, end exclusive, by start, then kind) and
    ``redacted_text``.  A null text has no spans and stays null.  Without a
    model only strict spans are found.  Repeated rows get equal results.
    """
    added = "base_spans array<string>, spans array<string>, redacted_text string"
    names = [x.split()[0] for x in added.split(", ")]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                texts = part.column("text")
                data, offsets = text_bytes(texts)
                hits = np.concatenate([np.zeros(1, np.int64), np.cumsum(_AT_OR_DIGIT[data], dtype=np.int64)])
                base: list[list[str]] = [[]] * len(texts)
                every: list[list[str]] = [[]] * len(texts)
                changed = {}
                for k in np.flatnonzero(np.diff(hits[offsets])).tolist():
                    text = texts[k].as_py()
                    strict, spans = all_spans(text, model, least_probability)
                    base[k], every[k] = ([f"{KINDS[j]}:{a}:{b}" for a, j, b in x] for x in (strict, spans))
                    if spans:
                        changed[k] = redacted(text, spans)
                if changed:
                    mask = np.zeros(len(texts), bool)
                    mask[list(changed)] = True
                    texts = pc.replace_with_mask(texts, pa.array(mask), pa.array(changed.values(), texts.type))
                new = [pa.array(base, pa.list_(pa.string())), pa.array(every, pa.list_(pa.string())), texts]
                yield pa.RecordBatch.from_arrays([*part.columns, *new], [*part.schema.names, *names])

    docs = docs.drop(*names).withColumn("text", F.col("text").cast("string"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(find, f"{schema}, {added}")
