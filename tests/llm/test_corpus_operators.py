"""Corpus operators against brute force, exact round trips and odd rows. All texts are made up for the tests."""

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from loanlens.llm import chat, components, decontaminate, jaccard, pieces, pseudonyms, quality, secrets, shards
from loanlens.llm import substrings, suffix_sort, text, token_files

ODD = [None, "", " \n\t ", "one", "a  b\n c ", "x y ▁ z", "日本語 テスト", "<|endoftext|> end", "\n\n", "é" * 300]


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    made = ["".join(draw.choice("abcdefghij") for _ in range(draw.randint(1, 7))) for _ in range(words)]
    return " ".join(made).replace(" a", "\na")


@pytest.fixture(scope="module")
def rows():
    base = [prose(k, 30 + 9 * k) for k in range(24)]
    texts = [*ODD, *base, *base[:4], base[3] + " more", "Aha " + base[5], base[7][:400] + base[9][50:600]]
    texts += [f"{prose(100 + k, 12)} {base[20][:300]} {prose(200 + k, 12)}" for k in range(12)]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark, rows):
    made = spark.createDataFrame([(i, t, i, "x") for i, t in rows], "doc_id long, text string, n_words long, shard string")
    return made.repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


def test_quality_measures_equal_brute_force(docs, rows, empty):
    got = by_id(quality.quality_ledger(docs).select("doc.doc_id", *quality.MEASURES, "failed_rules"))
    for i, t in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        found = Counter(windows)
        again = {k + j for k, w in enumerate(windows) if found[w] > 1 for j in range(8)}
        assert (got[i]["n_words"], got[i]["word_chars"]) == (len(words), sum(map(len, words)))
        assert got[i]["n_repeat_words"] == len(again)
        assert (got[i]["failed_rules"] & 1 == 1) == (len(words) < 20)
    assert quality.quality_ledger(empty).count() == 0


def test_ablation_counts_what_one_rule_rejects_alone(docs):
    ledger = quality.quality_ledger(docs)
    report = {(r["policy"], r["rule"]): r for r in quality.ablation_report(ledger).collect()}
    short = report["base-1", "too_few_words"]
    assert short["failing"] == ledger.where("n_words < 20").count() >= short["rejected_by_this_alone"] > 0


def test_secrets_equal_plain_patterns_and_checksums():
    token = "ghp_" + "x" * 30  # invented, with its right checksum
    value, digits = zlib.crc32(b"x" * 30), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = secrets.BASE62[digit] + digits
    sample = f'é PASSWORD = "hunter2hunter2" {token}{digits} {token}000000 AKIA{"Z" * 16} {"0a" * 20} token: short'
    found = secrets.find_secrets(sample, secrets.keyword_automaton())
    assert [secrets.KINDS[kind] for _, kind, _ in found] == ["assign", "github", "access", "hex"]
    assert sample[found[0][0] : found[0][2]] == 'PASSWORD = "hunter2hunter2'


def test_pseudonyms_keep_format_checks_and_links(spark, docs, empty):
    made = pseudonyms.Pseudonymizer("key")
    sample = "card 4111 1111 1111 1111, 2024-02-29, 10.0.0.1, jo.doe7@example.com, 4111 1111 1111 1112"  # invented
    new, count = made.apply(sample)
    assert count == 4 and len(new) == len(sample) and "jo.doe7" not in new and new.endswith("4111 1111 1111 1112")
    digits = pseudonyms.only_digits(new[5:24])
    assert pseudonyms.luhn_digit(digits[:-1]) == digits[-1]
    assert made.apply("4111-1111-1111-1111")[0].replace("-", "") == digits
    assert sorted(pseudonyms.permute(i, 90, b"k", "t") for i in range(90)) == list(range(90))
    assert pseudonyms.pseudonymize(docs, "key").columns == docs.columns
    assert pseudonyms.pseudonymize(empty, "key").count() == 0


def test_pseudonyms_replace_numbers_beside_other_digits():
    made, card, iban = pseudonyms.Pseudonymizer("key"), "4111 1111 1111 1111", "DE89 3704 0044 0532 0130 00"  # invented
    new_card, new_iban = made.apply(card)[0], made.apply(iban)[0]
    assert new_card != card and new_iban != iban
    for around in ("{} 12/27", "{} 123", "12 {}", "99 2024 {} 123 7", "{} 2027-13-01", "{}"):
        assert made.apply(around.format(card)) == (around.format(new_card), 1)
    for around in ("{} EUR 500", "{} 4", "AB12 3456 {} BIC", "{}"):
        assert made.apply(around.format(iban)) == (around.format(new_iban), 1)
    for kept in ("4111 1111 1111 1112", "2019 2020 2021 2022 2023 2025", "DE88 3704 0044 0532 0130 00 EUR 500"):
        assert made.apply(kept) == (kept, 0)


def test_shards_are_even_whole_and_numbered(docs, rows, empty):
    got = shards.assign_shards(docs, shards=4).collect()
    assert sorted(r["doc_id"] for r in got) == [i for i, _ in rows]
    texts, groups, slots = dict(rows), {}, {}
    for r in got:
        assert r["size"] == len((texts[r["doc_id"]] or "").encode()) + 1
        assert groups.setdefault(texts[r["doc_id"]] or "", r["shard"]) == r["shard"]
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shards.assign_shards(empty).count() == 0


def test_smallest_capacity_equals_exhaustive_search():
    draw = random.Random(3)
    for _ in range(50):
        sizes = [draw.randint(1, 30) for _ in range(draw.randint(1, 9))]
        best = min(
            max(sum(sizes[:a]), sum(sizes[a:b]), sum(sizes[b:])) for a in range(len(sizes) + 1) for b in range(a, len(sizes) + 1)
        )
        assert shards.smallest_capacity(sizes, 3) == best


def test_every_speaker_is_the_assistant_once(spark):
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", "<|im_end|>"), (1, 3, None, None)]
    turns += [(1, 1, "ann", "Hi"), (2, None, "ann", "alone"), (3, 0, "system", "nobody")]  # invented dialogue
    made = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {(r["conv_id"], r["perspective"]): r for r in chat.rotate_perspectives(made).collect()}
    assert set(got) == {(1, "ann"), (1, "bob"), (1, "unknown"), (2, "ann")}
    ann = got[1, "ann"]
    assert [ann["text"][s["start"] : s["end"]] for s in ann["trained"]] == ["Hi<|im_end|>"]
    assert "user name=bob\n< |im_end|><|im_end|>" in ann["text"] and ann["n_turns"] == 4


def test_pieces_equal_the_library_and_decode_exactly(docs, rows, empty):
    model = pieces.PieceModel("$TOKENIZER_DIR/piece_bpe_32k.model")
    library = pieces.SentencePieceProcessor(model_file=pieces.os.path.expandvars("$TOKENIZER_DIR/piece_bpe_32k.model"))
    for k in range(5):
        ids, _ = model.encode_units([" " + prose(k, 40)])
        assert ids.tolist() == library.encode(prose(k, 40))
    got = pieces.encode_pieces(docs, "$TOKENIZER_DIR/piece_bpe_32k.model", dropout=0.3).collect()
    assert len(got) == len(rows) and all(r["restored"] for r in got)
    one, other = (model.encode_units([prose(1, 99)], dropout=0.3, seed=s)[0].tolist() for s in (1, 2))
    assert one != other and one == model.encode_units([prose(1, 99)], dropout=0.3, seed=1)[0].tolist()


def test_each_occurrence_of_a_word_draws_its_own_merges(spark):
    made = spark.createDataFrame([(k, " international" * 200) for k in range(3)], "doc_id long, text string")
    path = "$TOKENIZER_DIR/piece_bpe_32k.model"
    got, again = (by_id(pieces.encode_pieces(made, path, dropout=0.3)) for _ in range(2))
    assert got == again and len({tuple(r["ids"]) for r in got.values()}) == 3 and all(r["restored"] for r in got.values())
    model = pieces.PieceModel(path)
    ways, word = set(), []
    for i in got[0]["ids"]:
        if model.decode(np.array([i])).startswith(b" "):
            ways.add(tuple(word))
            word = []
        word.append(i)
    assert len(ways) > 10


def test_token_files_hold_what_the_library_encodes(docs, rows, empty):
    path = "$TOKENIZER_DIR/byte_bpe_50k.json"
    got = by_id(token_files.read_token_checksums(token_files.write_token_files(docs, path, end_id=2)))
    tokenizer, start = Tokenizer.from_file(token_files.os.path.expandvars(path)), 0
    for i, t in rows:
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], dtype="<u4")
        assert (got[i]["start"], got[i]["n_tokens"], got[i]["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert token_files.read_token_checksums(token_files.write_token_files(empty, path, end_id=2)).count() == 0


def test_token_files_give_sequences_and_masks(tmp_path):
    writer = token_files.TokenWriter(str(tmp_path / "t.arrows"), 50_000)
    ids = np.arange(600_000) % 50_000
    for part in np.array_split(ids, 7):
        writer.append(part)
    writer.close()
    reader = token_files.TokenReader(str(tmp_path / "t.arrows"))
    assert (reader.tokens(262_000, 1_000) == ids[262_000:263_000]).all()
    last, mask = reader.sequence(600_000 // token_files.SEQUENCE)
    assert mask.sum() == 600_000 % token_files.SEQUENCE and (last[mask] == ids[-mask.sum() :]).all()


def test_repeated_substrings_equal_brute_force(docs, rows, empty, monkeypatch):
    got, seen = by_id(substrings.remove_repeated_substrings(docs)), set()
    for i, t in rows:
        raw = (t or "").encode()
        gone = bytearray(len(raw))
        for p in range(len(raw) - 99):
            if raw[p : p + 100] in seen:
                gone[p : p + 100] = b"\1" * 100
            seen.add(raw[p : p + 100])
        kept = bytes(c for c, g in zip(raw, gone) if not g)
        assert (got[i]["n_removed"], got[i]["kept_sha256"]) == (sum(gone), hashlib.sha256(kept).hexdigest())
        assert got[i]["n_spans"] == len(re.findall(b"\1+", gone)) == len(got[i]["removed"])
    assert substrings.remove_repeated_substrings(empty).count() == 0


def test_crowded_runs_are_dealt_out_anew_with_every_string_once():
    data = np.frombuffer(prose(5, 60).encode(), dtype=np.uint8)
    _, _, _, place = substrings.text_runs(data, np.array([0, len(data)]))
    _, split, start, end = substrings.fragments(data, place, np.zeros(len(place), np.int64), np.ones(len(place), np.int64))
    own, strings, _ = substrings.unpacked(split)
    assert sorted(k for a, n in zip(own, strings) for k in range(a, a + n)) == list(range(len(data) - 99))
    assert (end - start == strings + 99).all() and len(split) > len(place)


def test_suffix_sort_equals_plain_sort():
    data = np.frombuffer(b"abracadabra" * 9 + b"abracab", dtype=np.uint8)
    starts = np.random.default_rng(1).permutation(len(data))
    order, shared = suffix_sort.sort_suffixes(
        data, text.SliceHashes(data), starts, len(data) - starts, np.array([40, len(data) - 40])
    )
    raw = data.tobytes()
    for part in (slice(0, 40), slice(40, None)):
        assert [raw[s:] for s in starts[order[part]]] == sorted(raw[s:] for s in starts[part])


def test_similar_documents_equal_brute_force(docs, rows, empty):
    sets = {}
    for i, t in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(words[k : k + 4]) for k in range(max(len(words) - 3, 1))} if words else set()
    parent = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and 100 * len(a & b) >= 85 * len(a | b):
                    parent[i] = parent[j] = min(parent[i], parent[j])
    got = by_id(jaccard.similarity_components(docs))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == {i: (len(s), parent[i]) for i, s in sets.items()}
    assert jaccard.similarity_components(empty).count() == 0


@pytest.mark.parametrize("tile", [512, 2])
def test_links_are_counted_between_all_similar_documents(spark, docs, empty, monkeypatch, tile):
    monkeypatch.setattr(jaccard, "TILE_CLASSES", tile)
    words = [f"w{k}" for k in range(120)]
    texts = [" ".join([*words[k : k + 100]]) for k in range(0, 20, 2)] + [" ".join(words[:100]), "alone here", None]
    sets = [{tuple((t or "").split()[k : k + 4]) for k in range(max(len((t or "").split()) - 3, 1))} for t in texts]
    made = spark.createDataFrame([*enumerate(texts), (0, texts[0])], "doc_id long, text string")
    got = by_id(jaccard.similarity_join(made))
    for i, a in enumerate(sets[:-1]):
        assert got[i]["n_links"] == sum(100 * len(a & b) >= 85 * len(a | b) for b in sets[:-1]) - 1
    assert got[len(texts) - 1]["n_links"] == 0 and len({r["component_id"] for r in got.values()}) == 3
    assert jaccard.similarity_join(empty).count() == 0


def test_components_of_a_long_path(spark):
    edges = spark.range(1, 40).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b")).union(spark.sql("select 90L, 80L"))
    got = {r["node"]: r["component"] for r in components.connected_components(edges).collect()}
    assert got == {**{i: 0 for i in range(40)}, 80: 80, 90: 80}


def test_benchmark_passages_are_found_also_when_edited(spark, docs, empty):
    item = prose(77, 60)
    edited = item[:100] + "#" + item[101:]
    made = [(1, prose(1, 50) + item.upper() + prose(2, 50)), (2, "é " + edited), (3, prose(3, 300)), (4, None), (5, item[:40])]
    corpus = spark.createDataFrame(made, "doc_id long, text string")
    benchmark = spark.createDataFrame([("q", item), ("r", None), ("s", "short")], "item_id string, text string")
    got = by_id(decontaminate.find_contamination(corpus, benchmark))
    assert set(got) == {1, 2} and got[2]["edits"] == 1 and got[2]["start"] == 2
    assert [r["doc_id"] for r in decontaminate.drop_contaminated(corpus, benchmark).collect()] == [3, 4, 5]
    assert decontaminate.find_contamination(empty, benchmark).count() == 0


def test_exact_passages_are_found_beside_heavy_edits(spark):
    item = prose(78, 80).replace("\n", " ")[:199] + "z"
    edited = item[:100] + "".join("#" if k % 5 == 0 else c for k, c in enumerate(item[100:]))  # 20 characters replaced
    # From place 40 on, the first 80 characters have four edits, which is just allowed; from place 50 on there are six.
    texts = [(1, f"é {edited} {prose(4, 20)}"), (2, edited[40:]), (3, edited[50:])]
    corpus = spark.createDataFrame(texts, "doc_id long, text string")
    benchmark = spark.createDataFrame([("q", item)], "item_id string, text string")
    got = by_id(decontaminate.find_contamination(corpus, benchmark))
    assert set(got) == {1, 2} and got[2]["edits"] == 4 and got[1]["start"] == 2 and 102 <= got[1]["end"] < 140
    assert 100 * got[1]["edits"] <= decontaminate.EDIT_PERCENT * (got[1]["end"] - got[1]["start"])


def test_longest_stretch_equals_exhaustive_search():
    draw = random.Random(5)
    for _ in range(6):
        a = [draw.choice(b"abcd") for _ in range(45)]
        b = [draw.choice(b"abcd") if draw.random() < 0.08 else c for c in a if draw.random() > 0.03]
        a, b = np.array(a, np.uint8), np.array(b, np.uint8)
        sizes = [
            j - i
            for i in range(len(a)) for j in range(i + 20, len(a) + 1)
            for k in range(max(i - 3, 0), min(i + 4, len(b))) for m in range(max(j - i + k - 3, k), min(j - i + k + 3, len(b)) + 1)
            if a[i] == b[k] and a[j - 1] == b[m - 1]
            and decontaminate.banded_distance(a[i:j], b[k:m], 3) <= (j - i) * decontaminate.EDIT_PERCENT // 100
        ]
        got = decontaminate.longest_stretch(a, b, 20, 8)
        assert (got is None) == (not sizes)
        assert got is None or abs(got[1] - got[0] - max(sizes)) <= got[2]


def test_pipeline_stages_keep_columns(spark, docs, tmp_path):
    spark.createDataFrame([(1, prose(14, 40))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
    ids = {r["doc_id"] for r in kept.collect()}
    assert ids and not ids & {0, 1, 34}  # empty texts and later copies are gone


def test_text_blocks_cover_every_row():
    column = pa.array(["ab", None, "", "c" * 50, "d"])
    parts = [bytes(data[b[k] : b[k + 1]]) for _, data, b in text.text_blocks(column, 8) for k in range(len(b) - 1)]
    assert parts == [b"ab", b"", b"", b"c" * 50, b"d"]
