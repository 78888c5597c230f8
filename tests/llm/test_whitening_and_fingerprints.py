"""Whitening against a plain eigendecomposition; rearranged and edited texts against string operations.

Texts and vectors are made up for the tests.
"""

import hashlib
import math
import re

import numpy as np
import pytest

from gaugeworks.llm import fill_in_middle as middles
from gaugeworks.llm import phrase_fingerprints as prints
from gaugeworks.llm.whitening import fit_whitening, orthogonal_columns, pivoted_cholesky, principal_axes, whiten

TEXTS = [
    None,
    "",
    " ",
    "one",
    " two  words\n",
    "ünï cödé 漢字 and more, more and more\tof it  ",
    "this one holds <S> itself and stays as it is",
    "word " * 3000,
    "x" * 5000,
    *(f"document {k} talks about rivers, rain and gauge number {k * k} " * (k % 5 + 1) for k in range(60)),
]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(3 * k, text, k) for k, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows + rows[5:7], "doc_id bigint, text string, form int").repartition(3)


def test_factor_and_axes_of_deficient_scatter():
    rng = np.random.default_rng(3)
    points = rng.normal(size=(50, 4)) @ rng.normal(size=(4, 9))
    scatter = points.T @ points
    factor, order = pivoted_cholesky(scatter)
    assert factor.shape == (9, 4) and np.allclose(factor @ factor.T, scatter[order][:, order])
    turned = orthogonal_columns(factor)
    assert np.allclose(turned.T @ turned, np.diag((turned**2).sum(axis=0)), atol=1e-9)
    values, axes = principal_axes(scatter)
    assert np.allclose(values, np.linalg.eigvalsh(scatter)[::-1][:4]) and np.allclose(scatter @ axes, axes * values)
    assert principal_axes(np.zeros((3, 3)))[0].size == 0


def test_whitening_equals_plain_eigendecomposition(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(400, 12)) * np.linspace(0.1, 2, 12)
    points[300:] = points[:100]
    odd = [None, [], [None] + [1.0] * 11, [math.nan] * 12, [math.inf] * 12, [1e300] * 12, [1.0, 2.0]]
    rows = [(k, p.tolist(), "x") for k, p in enumerate(points)] + [(1000 + k, v, "x") for k, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, whitened string")
    fitted = fit_whitening(table, components=5)
    x = np.floor(points * 256).astype(int)
    distinct = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    assert fitted.n == len(distinct) == 300 and fitted.sums.tolist() == distinct.sum(axis=0).tolist()
    assert np.allclose(fitted.explained, values[::-1][:5] / values.sum()) and fitted.identity_error < 1e-9
    found = {r.vec_id: r for r in whiten(table, fitted).collect()}
    assert sorted(found) == list(range(400))
    expected = (x - distinct.mean(axis=0)) @ axes[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    got = np.array([found[k].whitened for k in range(400)])
    assert np.allclose(got * np.sign((got * expected).sum(axis=0)), expected)
    centre = distinct.sum(axis=0)
    assert [int(found[k].deviation) for k in range(400)] == ((300 * x - centre) ** 2).sum(axis=1).tolist()


def test_whitening_without_spread_or_rows(spark):
    columns = "vec_id bigint, embedding array<float>"
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], columns)
    assert [(r.vec_id, r.whitened, r.deviation) for r in whiten(same, fit_whitening(same)).collect()] == [(1, [], 0), (2, [], 0)]
    assert fit_whitening(spark.createDataFrame([], columns)) is None
    assert fit_whitening(spark.createDataFrame([(1, None)], columns)) is None


@pytest.mark.parametrize("window", [1 << 20, 7])
def test_middles_are_cut_and_restored(spark, docs, monkeypatch, window):
    monkeypatch.setattr(middles, "WINDOW_BYTES", window)
    unit = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
    for doc_id, text in enumerate(map(lambda t: t or "", TEXTS)):
        units = unit.findall(text)
        a, b, chosen, form = (int(sha(f"42:{doc_id}")[k : k + 8], 16) for k in range(0, 32, 8))
        a, b = sorted((a % (len(units) + 1), b % (len(units) + 1)))
        parts = ["".join(units[:a]), "".join(units[a:b]), "".join(units[b:])]
        if not text or "<S>" in text or chosen % 100 >= 50:
            expected = "plain", text
        elif form % 100 < 80:
            expected = "spm", f"<S>{parts[2]}<P>{parts[0]}<M>{parts[1]}"
        else:
            expected = "psm", f"<P>{parts[0]}<S>{parts[2]}<M>{parts[1]}"
        n, name, pieces, cut = middles.arrange(text.encode(), doc_id, 42, 50, 80)
        output = b"".join(p.bytes() for p in pieces)
        assert (n, name, output.decode()) == (len(units), *expected)
        assert [middles.characters(p) for p in cut] == ([len(p) for p in parts] if name != "plain" else [])
        assert b"".join(p.bytes() for p in middles.restore(output, name)).decode() == text


def test_middles_of_a_table(spark, docs):
    found = middles.fill_in_middle(docs, percent=100).collect()
    assert len(found) == len(TEXTS) + 2 and {r.form for r in found} == {"plain", "spm", "psm"}
    for r in found:
        assert r.output_sha256 == sha(r.output) and r.restored_sha256 == sha(TEXTS[r.doc_id // 3] or "")
        assert (r.prefix_chars is None) == (r.form == "plain")
    assert middles.fill_in_middle(docs.limit(0)).count() == 0


def test_fingerprints_equal_phrase_sets(monkeypatch):
    """On texts with few phrases the likeness is the exact share of common ones."""
    a, b = "the rain fell on the river and the rain stayed", "the rain fell on the road and the road stayed dry"

    def phrases(text):
        known, phrase = set(), ()
        for piece in re.findall(r"\S{1,4}", text):
            phrase += (piece,)
            if phrase not in known:
                known.add(phrase)
                phrase = ()
        return known

    one, other = (prints.Phrases().parse(t).fingerprint() for t in (a, b))
    assert prints.likeness(one, other) == len(phrases(a) & phrases(b)) / len(phrases(a) | phrases(b))
    assert prints.likeness(one, one) == prints.likeness("", "") == 1 and prints.likeness(one, "") == 0
    monkeypatch.setattr(prints, "SECTION_CHARS", 50)
    monkeypatch.setattr(prints, "DICTIONARY_PHRASES", 20)
    text = " ".join(map(str, range(500)))
    for at in (text.index(" 77 ") + 1, text.index(" 300 ") + 1):
        assert prints.Phrases().parse(text[:at]).copy().parse(text, at).fingerprint() == prints.Phrases().parse(text).fingerprint()


def test_edited_copies_are_nearer_than_other_documents(spark, docs):
    found = prints.edit_likeness(docs).collect()
    texts = [TEXTS[d // 3] or "" for d in sorted((r.doc_id for r in found), reverse=True)]
    assert len(texts) == len(TEXTS) + 2
    single = {r.doc_id: r.fingerprint for r in prints.phrase_fingerprints(docs).collect()}
    expected = {}
    for k, text in enumerate(texts):
        following, cut = texts[(k + 1) % len(texts)], len(text) // 3
        edited = text[: len(text) - cut] + following[:cut]
        expected.setdefault(text, []).append((sha(edited), prints.Phrases().parse(edited).fingerprint()))
    for r in found:
        text = TEXTS[r.doc_id // 3] or ""
        assert r.n_chars == len(text) and (r.edited_sha256, r.edited_fingerprint) in expected[text]
        assert r.fingerprint == single[r.doc_id] and 0 <= r.near_next <= 1
        assert r.near_edited == prints.likeness(r.fingerprint, r.edited_fingerprint)
    assert prints.edit_likeness(docs.limit(0)).count() == 0
    alone = prints.edit_likeness(docs.where("doc_id = 9")).first()
    assert alone.near_next == 1 and alone.edited_sha256 == sha("oneone"[:2] + "o")
