"""Token alignment, fill-in-the-middle texts and page archives against plain versions."""

import base64
import hashlib
import os
import re
from collections import Counter, defaultdict

import pytest

from keelson.llm import alignment, archives, infilling
from tests.llm.conftest import prose

UNIT = re.compile(r"[A-Za-z]+|[^A-Za-z]", re.S)
TEXTS = [
    "", None, "a", "Hello <|endoftext|> world", "été 東京 🙂🙂 x\x00y", "word\r\n\tword  " * 9, " lead", "a　b ﬁ", "=" * 700 + "🙂" * 300,
    "abc" * 4000 + "é1" * 3000, "keep <P> this", *(prose(k, 60) for k in range(40)), prose(1, 60), "</s> <0x41> ▁",
]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_infilling_matches_plain_version(documents):
    ids = [*range(len(TEXTS))]
    df = documents([*zip(ids, TEXTS, strict=True), (3, TEXTS[3]), (None, "no id")])
    rows = infilling.fill_in_middle(df)
    found = rows.withColumn("restored", infilling.restored("output", "form")).collect()
    assert len(found) == len(ids) + 2
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        text = "no id" if r.doc_id is None else TEXTS[r.doc_id] or ""
        units = UNIT.findall(text)
        key = "" if r.doc_id is None else r.doc_id
        h = [int(sha(f"1:{key}")[k : k + 8], 16) for k in (0, 8, 16, 24)]
        low, high = sorted(x % (len(units) + 1) for x in h[:2])
        p, m, s = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
        if not text or "<P>" in text or h[2] % 100 >= 90:
            expected = ("plain", None, None, text)
        elif h[3] % 100 < 20:
            expected = ("spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}")
        else:
            expected = ("psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}")
        assert (r.n, r.restored) == (len(units), text)
        assert (r.form, r.prefix_chars, r.middle_chars, r.output) == expected


@pytest.mark.parametrize("block", [1, 3, 64])
def test_unit_index_finds_every_place(block):
    for text in filter(None, [TEXTS[4], TEXTS[5][:90], TEXTS[11]]):
        index, units = infilling.UnitIndex(text.encode(), block), UNIT.findall(text)
        places = [len("".join(units[:k])) for k in range(len(units) + 1)]
        assert [index.chars_before(k) for k in range(len(units) + 1)] == places


def aligned(text, a, b):
    """Groups of a text as pairs of id lists, by comparing all token ends."""
    whole = f" {text}".encode()
    sides = []
    for tokens in (a, b):
        ids = tokens.encode([text])[0]
        ends = [0]
        for k in ids:
            ends.append(ends[-1] + len(tokens.pieces[k]))
        if b"".join(tokens.pieces[k] for k in ids) != whole:
            return []
        sides.append((ids, ends))
    (ids_a, ends_a), (ids_b, ends_b) = sides
    common = sorted({*ends_a} & {*ends_b})
    return [
        ([k for k, e in zip(ids_a, ends_a[1:]) if s < e <= t], [k for k, e in zip(ids_b, ends_b[1:]) if s < e <= t])
        for s, t in zip(common, common[1:])
    ]


@pytest.mark.parametrize("frequent", [1 << 20, 40, 0])
def test_alignment_matches_plain_version(documents, frequent):
    folder = os.environ["TOKENIZER_DIR"]
    a, b = (alignment.tokens_of(f"{folder}/{name}") for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    groups = [aligned(t, a, b) if t else [] for t in TEXTS]
    links = [Counter((x, y) for left, right in g for x in left for y in right) for g in groups]
    docs = Counter(pair for found in links for pair in found)
    most = defaultdict(int)
    for (x, _), n in docs.items():
        most[x] = max(most[x], n)
    rows = alignment.align_corpus(documents(list(enumerate(TEXTS))), frequent=frequent).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        g, found = groups[r.doc_id], links[r.doc_id]
        assert r.groups == ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in g)
        assert (r.n_a, r.n_b, r.n_groups) == (sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g))
        assert r.n_links == sum(found.values())
        assert r.n_best == sum(n for pair, n in found.items() if docs[pair] == most[pair[0]])
        assert r.count_sum == sum(n * docs[pair] for pair, n in found.items())


def test_both_encoders_agree():
    tokens = alignment.tokens_of(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    texts = [t for t in TEXTS if t] + ["don't  stop ...\n\n 12 345", " " * 300_000 + "x"]
    assert tokens.quick
    assert tokens.encode(texts) == [e.ids for e in tokens.model.encode_batch([f" {t}" for t in texts], add_special_tokens=False)]


def test_alignment_of_no_documents(documents):
    assert alignment.align_corpus(documents([(1, "x")]).where("doc_id > 1")).count() == 0


PAGES = "page_id bigint, url string, html string, range int, first int, content int"


def test_archives_keep_every_page(spark, tmp_path):
    long = "<p>é</p>" * 40_000
    bodies = ["<p>one</p>", None, "", long, "<p>two</p>"]
    pages = [(k, f"http://example.com/{k}", bodies[k % 7 % 5] if k % 7 < 5 else f"<p>{k}</p>") for k in range(300)]
    pages += [(500, "http://example.com/a b\r\nX: y", "\r\n\r\nWARC/1.1\r\n"), (501, None, long), (None, "no id", "<p>one</p>"), (4, "http://again", "<p>two</p>")]
    df = spark.createDataFrame([(*p, 0, 0, 0) for p in pages], PAGES).repartition(5)
    first = {}
    for page_id, _, html in pages:
        if page_id is not None:
            first[html or ""] = min(page_id, first.get(html or "", page_id))
    folders = [f"{tmp_path}/one", f"file://{tmp_path}/two"]
    manifests = [
        archives.write_archives(rows, folder, range_bytes=500_000, file_bytes=2_000)
        for rows, folder in zip([df, df.repartition(2)], folders, strict=True)
    ]
    found = archives.read_archives(spark, folders[1], payloads=True).collect()
    expected = []
    for page_id, _, html in pages:
        data = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        revisit = page_id is not None and first[html or ""] < page_id
        expected.append((page_id, len(data), digest, "revisit" if revisit else "response", first[html or ""] if revisit else None, None if revisit else data))
    got = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, r.payload and bytes(r.payload)) for r in found]
    assert sorted(got, key=str) == sorted(((*e[:5], e[5] or (b"" if e[5] is not None else None)) for e in expected), key=str)
    assert {r.url for r in found if r.page_id == 500} == {"http://example.com/a%20b%0D%0AX:%20y"}
    # The same pages give the same files, whatever their partitions, and nothing else is left.
    names = [sorted(r.file for r in m.collect()) for m in manifests]
    assert names[0] == names[1] and len(names[0]) > 3
    for name in names[0]:
        assert (tmp_path / "one" / name).read_bytes() == (tmp_path / "two" / name).read_bytes()
    assert sorted(p.name for p in (tmp_path / "one").iterdir()) == sorted([*names[0], "manifest"])


def test_small_payloads_are_not_revisited(spark, tmp_path):
    df = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abcd"), (4, "u", "abcd")], "page_id bigint, url string, html string")
    archives.write_archives(df, f"{tmp_path}/a", least_revisit=3)
    kinds = {r.page_id: r.refers_to for r in archives.read_archives(spark, f"{tmp_path}/a").collect()}
    assert kinds == {1: None, 2: None, 3: None, 4: 3}


def test_damaged_archives_are_errors(spark, tmp_path):
    import gzip

    df = spark.createDataFrame([(1, "u", "some text")], "page_id bigint, url string, html string")
    (row,) = archives.write_archives(df, f"{tmp_path}/a").collect()
    path = tmp_path / "a" / row.file
    path.write_bytes(gzip.compress(gzip.decompress(path.read_bytes()).replace(b"some text", b"some tent")))
    with pytest.raises(Exception, match="damaged"):
        archives.read_archives(spark, f"{tmp_path}/a").collect()


def test_no_pages_give_no_records(spark, tmp_path):
    archives.write_archives(spark.createDataFrame([], "page_id bigint, url string, html string"), f"{tmp_path}/a")
    assert archives.read_archives(spark, f"{tmp_path}/a").count() == 0
