"""The corpus operators against brute force and exact round trips, on small documents made up for the tests."""

import random
import re
import textwrap
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from tokenizers import Tokenizer

from joblake.llm import exact_dedup, licenses, mixing, packing, quality_rules, simhash, token_files
from joblake.llm.common import TextEncoder, tokenizer_json

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, part string"
ODD = [None, "", " ", "\n", "a", "a b", "x " * 5000, "é" * 40, "Same text here\n" * 3, "Same text here\n" * 3]


def frame(spark, texts, ids=None):
    """Documents with an extra column whose name an operator uses inside."""
    ids = range(len(texts)) if ids is None else ids
    rows = [(i, t, "en" if n % 2 else None, [None, "a", "b", "c"][n % 4], len(t or ""), "extra")
            for n, (i, t) in enumerate(zip(ids, texts))]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    words = ["".join(rng.choices("aeinorst", k=rng.randint(1, 7))) for _ in range(300)]
    made = [" ".join(rng.choices(words, k=rng.randint(1, 400))) for _ in range(120)]
    near = [t + " end" for t in made[:20]]
    return ODD + made + made[:15] + near


def rows_by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_quality_counts_match_plain_counting(spark, texts):
    found = rows_by_id(quality_rules.judge_documents(frame(spark, texts)))
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        inside = {k + d for k, w in enumerate(windows) if windows.count(w) > 1 for d in range(3)} if len(words) < 1000 else \
            set(range(len(words)))
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\r\x0b\x0c")]
        r = found[i]
        assert (r.n_words, r.n_repeat_words, r.n_dup_lines) == (len(words), len(inside), len(lines) - len(set(lines)))
        assert r.word_chars == sum(len(w.decode()) for w in words)
        assert r.base_failed == (len(words) < 50 or 100 * len(inside) > 50 * len(words))


def test_hosts_with_many_failures_lose_their_documents(spark):
    good = " ".join(f"word{i}" for i in range(60))
    rows = [(i, "spam" if i % 20 else good, None, "bad", 0, "") for i in range(200)]
    rows += [(1000 + i, good, None, f"host{i % 5}", 0, "") for i in range(200)]
    rows += [(2000, good, None, None, 0, "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = {r.doc_id for r in quality_rules.judge_documents(docs).where("kept").collect()}
    assert kept == {*range(1000, 1200), 2000}
    assert {r.doc_id for r in quality_rules.keep_good_documents(docs).collect()} == kept


def test_documents_over_a_limit_go_though_their_host_is_good(spark):
    good = " ".join(f"word{i}" for i in range(60))
    bad = [good + " #" * 10, good + "\nline" * 6]
    docs = spark.createDataFrame([(i, t, None, "host", 0, "") for i, t in enumerate([*bad, *[good] * 20])], SCHEMA)
    judged = quality_rules.judge_documents(docs)
    assert judged.where("base_failed").count() == 0
    assert {r.doc_id for r in judged.where("kept").collect()} == {*range(2, 22)}
    assert {r.doc_id for r in quality_rules.keep_good_documents(docs).collect()} == {*range(2, 22)}


def weak(text):
    """A fingerprint under which all texts of a length collide."""
    return F.length(text).cast("bigint") * 0


@pytest.mark.parametrize("fingerprint", [exact_dedup.fingerprint_once, weak])
def test_exact_groups_match_text_equality(spark, texts, fingerprint):
    found = rows_by_id(exact_dedup.mark_duplicates(frame(spark, texts), fingerprint))
    last, size = {}, {}
    for i, t in enumerate(texts):
        last[t or ""], size[t or ""] = i, size.get(t or "", 0) + 1
    for i, t in enumerate(texts):
        r = found[i]
        assert (r.keep_id, r.group_size, r.kept) == (last[t or ""], size[t or ""], last[t or ""] == i)


def test_exact_dedup_keeps_one_of_rows_alike_in_all(spark):
    docs = frame(spark, ["a", "a", "a", "b", "b", None, None], [1, 2, 2, None, None, 5, 6])
    assert exact_dedup.mark_duplicates(docs).where("kept").count() == 3
    left = exact_dedup.drop_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in left.collect()) == [(0, "b"), (2, "a"), (6, "")]


def test_polynomial_hashes_combine():
    data = random.Random(3).randbytes(3 * exact_dedup.CHUNK + 17)
    for cut in (0, 1, exact_dedup.CHUNK, len(data)):
        left, right = exact_dedup.polynomial_hashes(data[:cut]), exact_dedup.polynomial_hashes(data[cut:])
        assert exact_dedup.combine(left, right, len(data) - cut) == exact_dedup.polynomial_hashes(data)


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(x, 42) for x in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints):
    """Smallest index reachable over pairs that differ in at most two bits."""
    root = list(range(len(prints)))
    for _ in prints:
        new = [min(root[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
        if new == root:
            return root
        root = new


def test_near_duplicates_match_brute_force(spark, texts):
    prints = [plain_fingerprint(t) for t in texts]
    found = rows_by_id(simhash.near_duplicates(frame(spark, texts)))
    assert [found[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [found[i].component_id for i in range(len(texts))] == components(prints)


@pytest.mark.parametrize("max_bucket", [0, 4, 10_000])
def test_fingerprint_links_join_all_pairs_within_two_bits(spark, max_bucket):
    rng = random.Random(5)
    prints = {0, 1, 3, 2 ** 64 - 1}
    for _ in range(25):
        p = rng.getrandbits(64)
        for _ in range(12):  # a chain of small steps
            prints.add(p)
            p ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
    prints = sorted(prints)
    signed = [int(np.uint64(p).view(np.int64)) for p in prints]
    links = simhash.fingerprint_links(spark.createDataFrame([(x,) for x in signed], "bits bigint"), max_bucket=max_bucket)
    root = {x: x for x in signed}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links.collect():
        assert (a ^ b).bit_count() <= 2 or ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 2
        root[find(a)] = find(b)
    want = components(prints)
    for i, x in enumerate(signed):
        assert (find(x) == find(signed[want[i]]))
    assert len({find(x) for x in signed}) == len(set(want))


def test_mix_reaches_targets(spark, texts):
    docs = frame(spark, texts)
    mixed = mixing.mix_documents(docs)
    rows = mixed.join(docs.select("doc_id", "source"), "doc_id").collect()
    by = {}
    for r in rows:
        assert r.taken <= 3 * r["size"] and r.taken == r.copies * r["size"]
        by.setdefault(r.source, []).append(r)
    for group in by.values():
        assert abs(sum(r.taken for r in group) - group[0].target) <= 0.02 * group[0].target + 5
    again = mixing.mix_documents(docs.repartition(7)).select("doc_id", "copies")
    assert sorted(again.collect()) == sorted(mixed.select("doc_id", "copies").collect())
    assert mixing.mixed_documents(docs).count() == sum(r.copies for r in rows)


def test_source_targets_reshare_what_exceeds_three_times_a_source():
    assert mixing.source_targets({"a": 10, "b": 90, None: 0}) == {"a": 30.0, "b": 70.0, None: 0.0}
    assert mixing.source_targets({}) == {}


@pytest.mark.parametrize("name", [token_files.TOKENIZER_FILE, packing.TOKENIZER_FILE])
def test_encoder_gives_the_tokenizers_ids(texts, name):
    encoder, plain = TextEncoder(tokenizer_json(None, name)), Tokenizer.from_str(tokenizer_json(None, name))
    odd = ["a <|endoftext|> hi", "<|startoftext|>Two words<|endoftext|>", "A <|EndOfText|> b", "x<|endoftext|", "a  b\n\n  c \t d ", "İstanbul ΟΔΟΣ. é ' s 't", "<|endoftext|> hi", "\x1c a\x1c", "it's we'll don't.1a2 aя яa",
           "éx á! x²y naïvé", "Ｆull ẞß a_b", "a  b", "word " * 300_000,
           "J\u030cA I\u0307x T\u0308\nH\u0331e", "THE\nThe\tthe\r\nDON'T 'S ÉTÉ\x0bÀ I'M", "Don't\n\n 'RE"]
    for text, ids in zip(texts + odd, encoder.encode_all(texts + odd), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [token_files.TOKENIZER_FILE, packing.TOKENIZER_FILE])
def test_encoder_gives_the_tokenizers_ids_in_all_scripts(name):
    """Random strings of letters, marks, accents, control characters and spaces, side by side."""
    encoder, plain = TextEncoder(tokenizer_json(None, name)), Tokenizer.from_str(tokenizer_json(None, name))
    rng = random.Random(10)
    ranges = [(32, 127), (0, 160), (0xC0, 0x250), (0x300, 0x370), (0x370, 0x530), (0x5D0, 0x700), (0x900, 0xA00), (0xE00, 0xE80),
              (0x1E00, 0x2070), (0x3040, 0x3100), (0x4E00, 0x4F00), (0xAC00, 0xAD00), (0xFF00, 0xFF60), (0x1F600, 0x1F640)]
    texts = ["Merhaba İstanbul", "x (İ)", "a,\x7fb", "end.\x1b[0m", *(f"{a}{chr(c)}{b}" for c in range(0x250) for a, b in ("  ", "a(", ").", "'B"))]
    for _ in range(4000):
        some = rng.sample(ranges, 3)
        texts.append("".join(rng.choice(" aB.") if rng.random() < 0.5 else chr(rng.randrange(*rng.choice(some))) for _ in range(rng.randint(1, 25))))
    for text, ids in zip(texts, encoder.encode_all(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, text


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_packed_ids_come_back(bits, tmp_path):
    from pyarrow import fs

    ids = np.random.default_rng(1).integers(0, 1 << bits, 1000, dtype=np.uint64).astype(np.uint32)
    assert (token_files.unpack(token_files.pack(ids, bits), len(ids), bits) == ids).all()
    system, path = fs.LocalFileSystem(), str(tmp_path / "ids.bin")
    with token_files.IdFileWriter(system.open_output_stream(path), bits, block_ids=64) as out:
        for i, part in enumerate(np.split(ids, [1, 1, 300, 999])):
            out.add(i or None, part)
    with system.open_input_file(path) as stream:
        file = token_files.IdFile(stream)
        for a, b in [(0, 1000), (63, 65), (5, 5), (999, 1000), (128, 192)]:
            assert (file.ids(a, b) == ids[a:b]).all()


def test_token_files_round_trip(spark, texts, scratch):
    docs = frame(spark, texts, [None, *range(1, len(texts))])
    text = tokenizer_json(None, token_files.TOKENIZER_FILE)
    index = token_files.write_token_files(docs, f"file://{scratch}", text)
    encoder, start = TextEncoder(text), 0
    found = sorted(token_files.read_token_files(index).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == [None, *range(1, len(texts))]
    for r, t in zip(found, texts):
        assert r.start == start and bytes(r.ids) == encoder.encode(t) + bytes(4)
        start += len(r.ids) // 4


def test_packing_uses_every_token_once(spark, texts):
    text = tokenizer_json(None, packing.TOKENIZER_FILE)
    docs = frame(spark, texts, [None, 1, 1, *range(3, len(texts))])
    pieces = packing.pack_documents(docs, text, window=128, shard_documents=50).toPandas()
    encoder = TextEncoder(text)
    want = sorted(zlib.crc32(encoder.encode(t) + (1).to_bytes(4, "little")) for t in texts[3:])
    own = pieces[pieces["doc_id"] >= 3].sort_values(["doc_id", "start"]).groupby("doc_id")["ids"]
    assert sorted(zlib.crc32(b"".join(x)) for _, x in own) == want
    lengths = pieces["ids"].str.len() // 4
    placed = pieces.assign(length=lengths).sort_values(["sequence_id", "offset"])
    filled = placed.groupby("sequence_id")["length"]
    assert (placed["offset"] == filled.cumsum() - placed["length"]).all()
    assert filled.sum().max() <= 128 and (filled.sum() < 128).sum() <= 5


def test_neighbours_are_scored_by_all_tokens():
    rng = np.random.default_rng(4)
    made = [np.minimum(rng.geometric(0.02, rng.integers(1, 300)), 499) for _ in range(60)]
    rarity, mean = rng.random(500) + 0.1, 150.0
    index = packing.Bm25Index(made, rarity, mean)
    for text in made[:10]:
        want = [sum(packing.bm25_weights(rarity[t], (other == t).sum(), len(other), mean) for t in set(text.tolist()))
                for other in made]
        assert np.allclose(index.scores(text), want, rtol=1e-4)


def test_windows_take_copies_of_a_document_once(spark):
    rng = random.Random(8)
    made = [" ".join(rng.choices(["tree", "house", "river", "stone", "cloud", "field"], k=30)) for _ in range(80)]
    docs = frame(spark, made * 3, [*range(80)] * 3)
    pieces = packing.pack_documents(docs, tokenizer_json(None, packing.TOKENIZER_FILE), window=128)
    times = [r["count"] for r in pieces.groupBy("sequence_id", "doc_id").count().collect()]
    assert sum(n > 1 for n in times) <= 3


def test_related_documents_meet_in_a_shard(spark):
    rng = random.Random(9)
    topics = [["".join(rng.choices("aeinorstlm", k=6)) for _ in range(40)] for _ in range(8)]
    made = [" ".join(rng.choices(topics[i % 8], k=20)) for i in range(400)]
    pieces = packing.pack_documents(frame(spark, made), tokenizer_json(None, packing.TOKENIZER_FILE), window=256,
                                    shard_documents=50).toPandas()
    share = pieces.assign(topic=pieces["doc_id"] % 8).groupby("sequence_id")["topic"].agg(lambda x: x.value_counts(True).iloc[0])
    assert share.mean() > 0.8


def test_shards_split_large_groups_of_equal_texts():
    texts = [np.arange(50)] * 3000 + [np.arange(i, i + 50) for i in range(1000)]
    places = np.random.default_rng(5).integers(-2 ** 63, 2 ** 63 - 1, len(texts))
    points = packing.content_points(texts, places, np.ones(1050), 50.0)
    sizes = np.bincount(packing.leaf_numbers(points, packing.split_tree(points[::4], 20)), minlength=20)
    assert sizes.max() < 2 * len(texts) / 20


def test_license_templates_match_brute_force(spark):
    lines = [t for _, t in licenses.TEMPLATES]
    rng = random.Random(2)
    made = []
    for t in lines * 6:
        words = t.split()
        made.append(" ".join(rng.sample(words, rng.randint(len(words) // 2, len(words)))))
    texts = [None, "", *lines, *made, "x\n" + lines[0].upper() + "\ny", "Apache License", "the mit licenses"]
    found = rows_by_id(licenses.scan_licenses(frame(spark, texts)))

    def words(t):
        return set("".join(c if c.isalnum() else " " for c in t.lower()).split())

    for i, text in enumerate(texts):
        want = {label for label, t in licenses.TEMPLATES for line in (text or "").split("\n")
                if len(words(line) & words(t)) >= licenses.MIN_CONTAINMENT * len(words(t)) - 1e-9}
        base = {x for x in found[i].base_labels.split(",") if x}
        assert {x for x in found[i].labels.split(",") if x} == want | base, text
    assert found[len(texts) - 2].base_labels == "apache" and found[len(texts) - 1].n_base == 0


def test_license_phrases_are_counted_as_in_plain_python(spark):
    rng = random.Random(16)
    parts = ["😀", "😀😀", "MIT", "License", "mit-license", "CC", "BY", "é", "GNU General\nPublic  License", "Apache", "license", "x1", "İ", "mit licenses"]
    texts = ["😀😀😀 MIT License x", *(rng.choice([" ", ", ", "\n"]).join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(300))]
    found = rows_by_id(licenses.scan_licenses(frame(spark, texts)))
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        places = {k: label for phrase, label in licenses.PHRASES.items() for k in range(len(words))
                  if words[k:k + len(phrase.split())] == phrase.split()}
        r = found[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(places), min(places, default=None), max(places, default=None))
        assert r.base_labels == ",".join(sorted(set(places.values())))


@pytest.mark.parametrize("width", [20, 40, 72])
def test_wrapped_license_notices_are_found(spark, width):
    filler = "some other words stand here " * 30
    texts = [filler + "\n" + textwrap.fill(t, width, initial_indent=" * ", subsequent_indent=" * ") + "\n" + filler
             for _, t in licenses.TEMPLATES]
    found = rows_by_id(licenses.scan_licenses(frame(spark, texts)))
    for i, (label, _) in enumerate(licenses.TEMPLATES):
        assert label in found[i].labels.split(",") and found[i].score == 1


def test_words_scattered_over_a_long_line_are_no_notice(spark):
    texts = [" ".join(f"{w} " + "other " * 9 for w in t.split()) for _, t in licenses.TEMPLATES]
    assert {(r.labels, r.score) for r in licenses.scan_licenses(frame(spark, texts)).collect()} == {("", 0.0)}


@pytest.mark.parametrize("operator", [
    quality_rules.judge_documents, quality_rules.keep_good_documents, exact_dedup.mark_duplicates,
    exact_dedup.drop_duplicates, simhash.near_duplicates, simhash.keep_one_of_each_group, mixing.mix_documents,
    mixing.mixed_documents, licenses.scan_licenses,
    lambda d: packing.pack_documents(d, tokenizer_json(None, packing.TOKENIZER_FILE)),
])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("operator", [
    quality_rules.keep_good_documents, exact_dedup.drop_duplicates, simhash.keep_one_of_each_group, mixing.mixed_documents])
def test_filters_return_the_columns_of_documents(spark, texts, operator):
    docs = frame(spark, texts)
    assert operator(docs).schema.names == docs.schema.names


@pytest.mark.parametrize("operator", [
    quality_rules.keep_good_documents, exact_dedup.drop_duplicates, simhash.keep_one_of_each_group, mixing.mixed_documents])
def test_columns_may_have_any_name(spark, texts, operator):
    docs = frame(spark, texts).withColumns({name: F.lit(name) for name in ("key", "rules", "copies", "copy", "component", "Key_")})
    found, plain = operator(docs), operator(frame(spark, texts))
    assert found.columns == docs.columns and found.count() == plain.count()
    assert {r["key"] for r in found.select("key").distinct().collect()} <= {"key"}


def test_documents_without_an_id_are_mixed_too(spark):
    docs = frame(spark, ["one two three four"] * 40, [None] * 20 + [*range(20)])
    mixed, most = mixing.mixed_documents(docs), mixing.mix_documents(docs).where("doc_id IS NULL").agg(F.max("copies")).first()[0]
    assert mixed.where("doc_id IS NULL").count() == 20 * most


def test_very_long_texts_are_compared_by_chunk(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "COMPARED_CHARS", 7)
    texts = ["é\n" * 50, "é\n" * 50, "é\n" * 49 + "é ", "", None, "x" * 14, "x" * 13 + "y"]
    found = rows_by_id(exact_dedup.mark_duplicates(frame(spark, texts), weak))
    assert [found[i].keep_id for i in range(7)] == [1, 1, 2, 4, 4, 5, 6]


def test_fingerprint_type_is_one_number():
    assert isinstance(exact_dedup.fingerprint.returnType, LongType)
