"""Quality rules and personal data on texts made up for the test."""

import random
import re

from gaugeworks.llm.personal_data import KINDS, all_spans, find_personal_data, fit_spans, redacted, strict_spans
from gaugeworks.llm.quality_rules import fit_quality, quality_rules


def sentences(rng, n):
    return " ".join("".join(rng.choice("aeioustnrl") for _ in range(rng.randrange(2, 9))) for _ in range(n))


def test_counts_of_small_texts(spark):
    rows = [(1, None), (2, ""), (3, "é b\n\né b\n é b"), (4, "a b c d e x a b c d e"), (5, "#1 *é* <b>"), (5, "#1 *é* <b>")]
    found = quality_rules(spark.createDataFrame(rows, "doc_id bigint, text string"), None).collect()
    numbers = [(r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in found]
    assert numbers == [
        (1, 0, 0, 0, 0, 0, True),
        (2, 0, 0, 0, 0, 0, True),
        (3, 6, 6, 0, 1, 0, True),
        (4, 11, 11, 0, 0, 10, True),
        (5, 3, 8, 5, 0, 0, True),
        (5, 3, 8, 5, 0, 0, True),
    ]


def test_classifier_on_rows_kept_out(spark):
    rng = random.Random(6)
    texts = [sentences(rng, 60) if k % 2 else sentences(rng, 60).replace(" ", "$$ ").upper() for k in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(200)], "doc_id bigint, quality int")
    model = fit_quality(docs, labels)
    kept = {r.doc_id: r.kept for r in quality_rules(docs.where("doc_id >= 200"), model).collect()}
    assert sum(kept[k] == bool(k % 2) for k in kept) >= 0.98 * len(kept)
    assert fit_quality(docs, labels.where("quality = 1")) is None
    assert fit_quality(docs.limit(0), labels) is None


def test_strict_spans_and_redaction(spark):
    text = "é a.b@c-d.example, 10.0.0.255 10.0.0.256 4111 1111 1111 1111 4111111111111112 +1 (555) 010-9999."
    rows = [(1, text), (2, None), (3, ""), (4, "no data"), (1, text)]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id bigint, text string"), None).collect()
    spans = [f"{kind}:{text.index(s)}:{text.index(s) + len(s)}" for kind, s in (("email", "a.b@c-d.example"), ("ip", "10.0.0.255"), ("phone", "+1 (555) 010-9999"))]
    assert found[0].base_spans == found[0].spans == found[4].spans == spans
    assert found[0].redacted_text == "é [email], [ip] 10.0.0.256 4111 1111 1111 1111 4111111111111112 [phone]."
    assert [(r.base_spans, r.redacted_text) for r in found[1:4]] == [([], None), ([], ""), ([], "no data")]
    assert redacted("abcdef", [(1, 0, 4), (2, 1, 5)]) == "a[email]f"


def test_trees_find_numbers_that_checks_miss(spark):
    """Phone numbers without a plus sign look like those with one; dates and versions do not."""
    rng = random.Random(7)
    number = lambda: f"({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"
    texts = [f"{sentences(rng, 8)} +1 {number()} {sentences(rng, 5)} {rng.randrange(10, 99)} 2024-0{rng.randrange(100, 999)}-{rng.randrange(1000, 9999)}x" for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    model = fit_spans(docs)
    asked = [f"{sentences(rng, 8)} {number()} {sentences(rng, 5)}" for _ in range(50)]
    found = find_personal_data(spark.createDataFrame(list(enumerate(asked)), "doc_id bigint, text string"), model).collect()
    assert sum(bool(r.spans) and not r.base_spans for r in found) >= 45


def test_trees_find_data_common_in_the_fitting_sample(spark):
    """Most addresses are written out and most phone numbers lack a plus sign; all names and numbers are made up."""
    rng = random.Random(9)
    word = lambda: "".join(rng.choice("aeioustnrl") for _ in range(6))
    digits = lambda n: str(rng.randrange(10 ** (n - 1), 10**n))
    loose = [
        lambda: f"{word()} [at] {word()} [dot] com",
        lambda: f"{word()}(at){word()}.org",
        lambda: f"({digits(3)}) 555-{digits(4)}",
        lambda: f"{digits(3)}-555-{digits(4)}",
    ]
    strict = [lambda: f"{word()}@{word()}.com", lambda: f"+1 ({digits(3)}) 555-{digits(4)}"]
    other = [
        lambda: f"{digits(2)} {digits(3)} 000",
        lambda: f"19{digits(2)} 19{digits(2)} 20{digits(2)}",
        lambda: f"K{digits(3)}-{digits(3)}-{digits(4)}",
        lambda: f"{digits(1)} @ {digits(1)}.{digits(2)}",
    ]
    inside = lambda made: f"{sentences(rng, 8)} {made()}. The {sentences(rng, 5)}"
    texts = [inside(rng.choice(rng.choice((loose, loose, loose, strict, other)))) for _ in range(1500)]
    model = fit_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    for made in loose:
        asked = [made() for _ in range(50)]
        hidden = [redacted(text, all_spans(text, model, 0.9)[1]) for text in (f"as {x}. The end" for x in asked)]
        assert sum(text in ("as [email]. The end", "as [phone]. The end") for text in hidden) >= 45, hidden
    for made in other:
        found = [all_spans(inside(made), model, 0.9) for _ in range(50)]
        assert sum(spans != strict for strict, spans in found) <= 5, made()


def test_candidates_per_document_bound_the_fit(spark, monkeypatch):
    sizes = []
    monkeypatch.setattr("gaugeworks.llm.personal_data.fit_trees", lambda x, y: sizes.append(len(y)))
    docs = spark.createDataFrame([(k, "10.0.0.1 " * 200) for k in range(3)], "doc_id bigint, text string")
    for n in (10, 150):
        fit_spans(docs, candidates_per_doc=n)
    assert sizes == [30, 450]


def test_strict_spans_equal_plain_patterns():
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    }
    rng = random.Random(8)
    for _ in range(5000):
        text = "".join(rng.choice("a12.-@ +_(") for _ in range(rng.randrange(40)))
        for kind, pattern in plain.items():
            wanted = [m.span() for m in re.finditer(pattern, text) if kind == "email" or all(int(p) <= 255 for p in m[0].split("."))]
            assert [(a, b) for a, k, b in strict_spans(text) if KINDS[k] == kind] == wanted, text


def test_long_runs_without_personal_data():
    """Each would take hours if every place in a run were tried anew."""
    for text in ("a" * 500_000 + "@", "1" * 500_000, "1." * 250_000):
        assert [s for s in all_spans(text, None, 0.9)[0] if s[1] != 1] == []
