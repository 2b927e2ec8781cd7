"""Licence, language, quality and toxicity operators against plain versions of their counts."""

import re
import zlib

from keelson.llm import language, licenses, quality, toxicity
from tests.llm.conftest import prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def rows_by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_license_places_and_templates(documents):
    full = dict(licenses.TEMPLATES)["isc"].replace("<<beginOptional>>/or<<endOptional>>", "/or")
    texts = [
        "Released under the MIT License. Again UNDER THE mit-license!",
        "Licensed under the Apache License, Version 2.0.",
        "Apache license version 20",
        f"{prose(1, 30)} {full} {prose(2, 30)}",
        full.replace("without fee", "for a fee"),
        "This work is licensed under the GNU General Public License, version 3.",
        "É CC BY-NC É",
        "",
        None,
        "cc by nc " * 20_000,
    ]
    found = rows_by_id(licenses.scan_licenses(documents([(k, t) for k, t in enumerate(texts)])))
    for k, text in enumerate(texts):
        words = WORD.findall((text or "").translate(LOWER))
        places = [
            (i, label)
            for phrase, label in licenses.PHRASES.items()
            for i in range(len(words))
            if words[i : i + len(phrase.split())] == phrase.split()
        ]
        row = found[k]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert row.first_word == min((i for i, _ in places), default=None)
        assert row.last_word == max((i for i, _ in places), default=None)
        assert 0 <= row.score <= 1
    assert [found[k].labels for k in range(7)] == ["mit", "apache-2", "", "isc", "", "gpl-3", "cc-by-nc"]


def test_template_regions():
    automaton = licenses.Automaton("a <<beginOptional>>b <<beginOptional>>c<<endOptional>><<endOptional>> <<var;words=0-2>> d")
    accepted = ["a d", "a b d", "a b c d", "a x y d", "a b c x y d"]
    refused = ["a", "a c x y d", "a x y z d", "b d", "a b c x y z d"]
    assert [automaton.match(t.encode().split(), 0) for t in accepted] == [len(t.split()) for t in accepted]
    assert [automaton.match(t.encode().split(), 0) for t in refused] == [None] * len(refused)


def test_line_quality_counts(documents):
    texts = [
        prose(3, 200) + ".",
        "one two three one two three " * 20,
        "Home | News | Sport | Login\n" * 30 + prose(4, 60) + ".",
        "é è ü # $ <b>\n\n é è ü # $ <b>\né è ü # $ <b> x",
        "",
        None,
        "word " * 100_000,
    ]
    found = rows_by_id(quality.judge_lines(documents([(k, t) for k, t in enumerate(texts)])))
    for k, text in enumerate(texts):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = list(zip(words, words[1:], words[2:], strict=False))
        seen = {}
        for i, w in enumerate(windows):
            seen.setdefault(w, []).append(i)
        repeated = len({i + d for at in seen.values() if len(at) > 1 for i in at for d in range(3)})
        row = found[k]
        assert row.n_words == len(words) and row.word_chars == sum(map(len, words))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == repeated
        assert row.base_failed == (len(words) < 50 or 100 * repeated > 50 * len(words))
    assert [found[k].kept for k in range(7)] == [True, False, False, False, False, False, False]


def test_notices_fail_and_unspaced_prose_passes():
    failing = [
        "By continuing to use this site you agree to our cookie policy and to the way we share data with partners.",
        "Alle Rechte vorbehalten, siehe auch unsere Hinweise zum Datenschutz und die weiteren Seiten dieses Hauses.",
        "Read more", "Home | News | Sport | Login", "Startseite",
    ]
    passing = [
        "ในวันนั้นฝนตกหนักมากและถนนทุกสายในเมืองก็เต็มไปด้วยน้ำจนรถแล่นไม่ได้",
        "那天下着大雨城里的每条街道都积满了水所以汽车都开不动了人们只好走路回家去看看家里的情况",
        "The council published a new privacy policy after the long debate in spring.", "It rained.",
    ]
    assert [quality.line_fails(x.encode().split()) for x in failing + passing] == [True] * 5 + [False] * 4


def test_language_of_held_out_documents(documents):
    vocabularies = {
        "aa": ["zorin", "velta", "mukko", "praden", "tirsk"],
        "bb": ["ouilla", "chéteau", "lègume", "naître", "roseau"],
    }
    rows = [(k, prose(k, 60, vocabularies[lang]), lang) for k in range(80) for lang in [["aa", "bb"][k % 2]]]
    odd = [(900, None, "aa"), (901, "", "bb"), (902, "12 34 ½ ² ¾ ① !", "aa"), (None, "velta mukko", None), (903, "zorin " * 50_000)]
    df = documents(rows + odd + rows[:2])
    out = language.identify_languages(df).collect()
    assert len(out) == df.count()
    wanted = {k: lang for k, _, lang in rows}
    for r in out:
        assert 0 <= r.score <= 1
        assert r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 4 == 2)
        if r.doc_id in wanted:
            assert r.lang_pred == wanted[r.doc_id]
    by_id = {r.doc_id: r.lang_pred for r in out}
    assert [by_id[k] for k in (900, 901, 902, 903)] == ["und", "und", "und", "aa"]
    assert language.identify_languages(df.limit(0)).count() == 0
    assert {r.lang_pred for r in language.identify_languages(df.drop("lang").selectExpr("*", "string(null) lang")).collect()} == {"und"}


def test_copies_do_not_fill_the_sample(documents):
    rows = [(k, f"velta mukko {k % 20}", "aa") for k in range(10_000)] + [(k, "zorin", "bb") for k in range(500)]
    rows += [(k, f"praden tirsk {k}", "bb") for k in range(150)]
    found = language.sample_per_language(documents(rows).select("text", "lang"), 100).collect()
    assert len({r.text for r in found}) == len(found)
    assert [sum(r.lang == lang for r in found) for lang in ("aa", "bb")] == [20, 100]


def test_languages_of_long_texts_only(documents):
    vocabularies = {"aa": ["zorin", "velta", "mukko", "praden"], "bb": ["ouilla", "chéteau", "lègume", "naître"]}
    rows = [(k, prose(k, [40, 4000][k % 2], vocabularies[lang]), lang) for k in range(40) for lang in [["aa", "bb"][k % 2]]]
    # The language of a long text need not show at its start.
    rows += [(100 + k, "12 34 " * 3000 + prose(k, 9000, ["тихий", "камень", "река"]), "cc") for k in range(9)]
    df = documents(rows)
    content = language.language_dictionaries(df.select("text", "lang"))
    assert sorted(content) == ["aa", "bb", "cc"] and "камень".encode() in content["cc"]
    assert max(map(len, content.values())) <= 1 << 17
    wanted = {k: lang for k, _, lang in rows}
    assert all(r.lang_pred == wanted[r.doc_id] for r in language.identify_languages(df).collect())


def brute_best(scores, gap_cost):
    return max((sum(scores[a:b]) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=0)


def test_passages_are_maximal_runs():
    import random

    model = toxicity.ToxicWords({b"x": 1.5, b"y": 0.4}, gap=0.25)
    rng = random.Random(5)
    for _ in range(200):
        text = [rng.choice([b"x", b"y", b"o", b"o", b"o", b"o"]) for _ in range(rng.randint(0, 30))]
        scores = [model.scores.get(w, -model.gap) for w in text]
        found = toxicity.passages(text, model)
        for a, b, s in found:
            assert abs(sum(scores[a:b]) - s) < 1e-9
            assert all(sum(scores[a:k]) > 0 and sum(scores[k:b]) > 0 for k in range(a + 1, b))
        assert all(found[k][1] <= found[k + 1][0] for k in range(len(found) - 1))
        if any(w in model.scores for w in text):
            assert abs(max(s for _, _, s in found) - brute_best(scores, model.gap)) < 1e-9


def test_toxicity_of_held_out_documents(spark, documents):
    # Made-up insults stand in for real ones.
    insults = ["grubface", "snotlord", "muckbrain"]
    rows, labels = [], []
    for k in range(300):
        toxic = k % 3 == 0
        text = prose(k, 120).split()
        if toxic:
            for at in (10, 40, 41):
                text.insert(at, insults[(k + at) % 3])
        rows.append((k, " ".join(text)))
        labels.append((k, 1, int(toxic)))
    odd = [(900, None), (901, ""), (None, "grubface snotlord"), (902, prose(7, 50_000))]
    marks = spark.createDataFrame(labels + labels[:3] + [(None, 1, 1), (900, None, None)], "doc_id bigint, quality int, toxic int")
    out = toxicity.score_toxicity(documents(rows + odd + rows[:2]), marks).collect()
    assert len(out) == len(rows) + len(odd) + 2
    for r in out:
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5)
        assert r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 5 == 0)
        if r.doc_id is not None and r.doc_id < 900:
            assert r.predicted == int(r.doc_id % 3 == 0)
    assert {r.doc_id: r.predicted for r in out if r.doc_id is None or r.doc_id >= 900} == {900: 0, 901: 0, 902: 0, None: 1}
    assert toxicity.score_toxicity(documents(rows).limit(0), marks.limit(0)).count() == 0


def test_every_toxic_passage_has_its_place(documents):
    # The insults are made up.
    model = toxicity.ToxicWords({b"snotlord": 6.0, b"grubface": 5.0}, gap=0.5)
    text = f"{prose(1, 40)} snotlord grubface {prose(2, 60)} snotlord snotlord {prose(3, 20)}"
    df = documents([(1, text), (2, prose(4, 30)), (3, None)])
    found = rows_by_id(df.select("doc_id", toxicity.toxicity(df.text, model).alias("t")).select("doc_id", "t.*"))
    assert [(p.start, p.stop) for p in found[1].passages] == [(40, 42), (102, 104)]
    assert found[1].n_passages == 2 and (found[1].first_word, found[1].end_word) == (102, 104)
    assert 0.5 < found[1].passages[0].score < found[1].passages[1].score <= found[1].score
    assert found[2].passages == found[3].passages == []


def test_clean_text_has_no_failing_or_repeated_lines(documents):
    line, other = f"{prose(1, 30)}.", f"{prose(2, 90)}é."
    rows = [(1, f"Home | News | About\n{line}\n\n{other}\n{line}\nRead more"), (2, None), (3, "Menu")]
    found = rows_by_id(quality.judge_lines(documents(rows)))
    assert found[1].kept and not found[3].kept
    assert [found[k].clean_text for k in (1, 2, 3)] == [f"{line}\n\n{other}", "", ""]
