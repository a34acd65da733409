"""Corpus operators against plain Python, library results and exact round trips, odd rows included."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from chanscope.llm import bpe, fingerprints, languages, licences, line_dedup, near_duplicates, packing, quality, token_files, toxicity
from chanscope.llm.components import connected
from chanscope.llm.tables import annotate
from chanscope.session import new_output_dir

WORD = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

# Texts made up for the tests.
STORY = "The old keeper climbed the tower each night and lit the lamp before the boats came home. "
ODD = [
    None,
    "",
    " ",
    "\n\n \t",
    "...",
    "it's  don't\x1c á ́ <|endoftext|> x<|startoftext|>y",
    "aaaaaaaaaaa aaa",
    "a \n b\n\n  c",
    "日本 語 テ 🙂 🙂🙂",
    STORY * 3,
    STORY * 3,
    "long " * 30_000,
]
SCHEMA = "doc_id long, text string, lang string, score string, id long"


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, text, None if i % 3 else "en", "old", 7) for i, text in enumerate(ODD)]
    return spark.createDataFrame([*rows, (None, "a row without an id", None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def sample(spark, sf001):
    return spark.read.parquet(f"{sf001}/documents.parquet")


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_token_files_round_trip(spark, odd):
    from tokenizers import Tokenizer

    folder = new_output_dir(spark, "test-tokens")
    token_files.write_token_files(odd, folder, WORD, 1)
    found = by_id(token_files.read_token_files(spark, folder))
    tokenizer, start = Tokenizer.from_file(WORD), found[None].n_tokens
    for i, text in enumerate(ODD):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert (found[i].start, found[i].n_tokens) == (start, len(ids))
        assert found[i].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_byte_bpe_equals_the_library(odd):
    from tokenizers import Tokenizer

    tokenizer, found = Tokenizer.from_file(BYTE), by_id(bpe.round_trip(odd, BYTE))
    for i, text in enumerate(ODD):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert found[i].n_tokens == len(ids)
        assert found[i].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert found[i].decoded_sha256 == hashlib.sha256(tokenizer.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_groups(texts):
    sets, root = {k: shingle_set(t) for k, t in texts.items()}, {k: k for k in texts}

    def top(k):
        return k if root[k] == k else top(root[k])

    holders = {}
    for k in sorted(texts):
        for other, shared in Counter(o for s in sets[k] for o in holders.get(s, ())).items():
            if 100 * shared >= 75 * len(sets[k] | sets[other]):
                low, high = sorted((top(k), top(other)))
                root[high] = low
        for s in sets[k]:
            holders.setdefault(s, []).append(k)
    return {k: (len(sets[k]), top(k)) for k in texts}


def test_near_duplicates_equal_brute_force(sample, odd):
    for docs in (sample, odd):
        texts = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect() if r.doc_id is not None}
        found = {k: (r.n_shingles, r.component_id) for k, r in by_id(near_duplicates.near_duplicates(docs)).items() if k is not None}
        assert found == brute_groups(texts)


def test_near_duplicates_split_over_blocks(sample, monkeypatch):
    texts = {r.doc_id: r.text for r in sample.select("doc_id", "text").collect()}
    monkeypatch.setattr(near_duplicates, "CLUSTER_BYTES", 3_000)
    monkeypatch.setattr(near_duplicates, "BUCKET_ROWS", 3)
    monkeypatch.setattr(near_duplicates, "HUBS", 1)
    found = {k: (r.n_shingles, r.component_id) for k, r in by_id(near_duplicates.near_duplicates(sample)).items()}
    assert found == brute_groups(texts)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(7, 7), (90, 80), (80, 90)], "a long, b long")
    assert {r.id: r.component for r in connected(links).collect()} == {i: 0 for i in range(41)} | {80: 80, 90: 80}


def test_repeated_passages_go_and_clean_text_stays(spark):
    # Passages made up for the test: lines of distinct words.
    def lines(seed, n):
        return "\n".join(" ".join(f"{chr(97 + (seed + i) % 26)}{seed}x{i}y{j}" for j in range(12)) for i in range(n))

    passage = lines(1, 5)
    rows = [(0, f"{lines(2, 3)}\n{passage}\n{lines(3, 3)}"), (1, f"{lines(4, 4)}\n{passage}\n{lines(5, 2)}"), (2, lines(6, 5)), (3, passage), (4, None)]
    found = by_id(line_dedup.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")))
    assert found[0].text == rows[0][1] and found[2].text == rows[2][1] and found[4].text is None
    assert found[1].text == f"{lines(4, 4)}\n{lines(5, 2)}" and found[1].removed_words == 60
    assert found[3].text == ""


def test_repeated_passages_inside_sentences_go_whole(spark):
    # Texts made up for the test: numbered words, in sentences that the passage starts and ends within.
    def words(name, n):
        return " ".join(f"{name}{i}" + "." * (i % 17 == 16) for i in range(n))

    passage = words("shared", 120).split(" ")
    rows, left = [(0, f"{words('first', 30)} {' '.join(passage)} {words('last', 30)}")], {}
    for k in range(1, 60):
        rows.append((k, f"{words(f'a{k}x', k)} {' '.join(passage[k : k + 50 + k % 9])} {words(f'b{k}x', 40)}"))
        left[k] = f"{words(f'a{k}x', k)} {words(f'b{k}x', 40)}"
    rows.append((60, "on and " * 100))
    found = by_id(line_dedup.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {k: found[k].text for k in left} == left and found[0].text == rows[0][1]
    assert found[60].text.split() == ("on and " * 13).split()[:25] and found[60].removed_words == 175


def test_quality_counts_equal_plain_python(odd):
    found = by_id(quality.quality_rules(odd, PIECE))
    for i, text in enumerate(ODD):
        words, seen, again = re.findall(r"[^\x20\x09-\x0D]+", text or ""), set(), 0
        for line in (text or "").split("\n"):
            again += line in seen and bool(re.search(r"[^\x20\x09-\x0D]", line))
            seen.add(line)
        runs = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        marked = {k + j for k in range(len(words) - 7) if runs[tuple(words[k : k + 8])] > 1 for j in range(8)}
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), again, len(marked))
        assert r.base_failed == (len(words) < 20 or 100 * len(marked) > 30 * len(words)) and not (r.base_failed and r.kept)


def test_copies_leave_the_quality_bands_alone(sample):
    english = sample.where("lang = 'en'").select("doc_id", "text", "lang")
    alone = {k: r.kept for k, r in by_id(quality.quality_rules(english, PIECE)).items()}
    copied = english.where("length(text) > 1000").orderBy("doc_id").limit(1).selectExpr("explode(sequence(-3000, -1)) AS doc_id", "text", "lang")
    found = by_id(quality.quality_rules(english.unionByName(copied), PIECE))
    assert sum(alone.values()) > 100 and {k: found[k].kept for k in alone} == alone


def test_packing_is_gapless_and_whole(odd):
    pieces = packing.pack_documents(odd, WORD, 1, 64).toPandas()
    placed = pieces.sort_values(["sequence_id", "offset"])
    ends = placed.groupby("sequence_id")["length"].cumsum()
    assert (placed["offset"] == ends - placed["length"]).all() and ends.max() <= 64
    assert set(pieces["doc_id"].dropna()) == set(range(len(ODD)))


def test_swaps_empty_a_sequence_that_best_fit_needs():
    # Among small random cases there are some in which best fit opens a sequence too many.
    random = np.random.default_rng(5)
    gained = 0
    for _ in range(400):
        lengths = random.integers(2, 9, 12).tolist()
        bins = packing.Bins(lengths, 12)
        bins.best_fit()
        before = len(bins.items)
        bins.local_search()
        assert sorted(i for held in bins.items for i in held) == list(range(12))
        assert all(sum(lengths[i] for i in held) + room == 12 for held, room in zip(bins.items, bins.room, strict=True))
        gained += before - sum(map(bool, bins.items))
    assert gained > 0


def test_toxicity_on_held_out_documents(spark, sf001, sample, odd):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    judge = toxicity.learn(sample, labels.where("doc_id % 4 <> 2"))
    scored = toxicity.score(sample, judge).join(labels.where("doc_id % 4 = 2"), "doc_id").collect()
    assert sum(r.predicted == r.toxic for r in scored) / len(scored) > 0.9
    assert {r.score for r in toxicity.score(odd, None).collect()} == {0.0}
    assert toxicity.learn(sample, labels.where("toxic = 0")) is None


def test_every_telling_term_is_chosen():
    # Made-up words, each in under 2 % of the toxic texts and in no other.
    toxic = np.arange(5_000) % 2 == 1
    texts = [" ".join(f"{chr(97 + k)}x{i // 2 % 60}" for k in range(10)) if i % 2 else "plain words" for i in range(5_000)]
    chosen = toxicity.choose_terms(pa.array(texts, pa.large_string()), toxic)
    rare = toxicity.terms(pa.array([" ".join(f"{chr(97 + k)}x{n}" for k in range(10) for n in range(60))], pa.large_string()))[0]
    assert len(rare) == 600 and np.isin(rare, chosen).all()


def test_pruned_search_finds_the_nearest_examples():
    random = np.random.default_rng(2)
    weights = np.where(random.random((300, 20)) < 0.2, random.random((300, 20)), 0)
    example, term = np.nonzero(weights)
    index = toxicity.BlockMaxIndex(example, term, weights[example, term], 20, size=8)
    for _ in range(50):
        asked = np.sort(random.choice(20, 4, replace=False))
        weight = random.random(4)
        exact = np.sort((weights[:, asked] @ weight).round(9))[::-1][:10]
        assert np.allclose(index.nearest(asked, weight, 10)[1], exact, atol=1e-8)


def test_languages_on_held_out_documents(sample, odd):
    profiles = languages.learn_profiles(sample.where("doc_id % 5 <> 0"))
    found = languages.identify(sample.where("doc_id % 5 = 0"), profiles).collect()
    assert sum(r.lang == r.lang_pred for r in found) / len(found) > 0.97
    strange = by_id(languages.identify(odd, profiles))
    assert [strange[i].lang_pred for i in range(5)] == ["und"] * 5 and strange[9].lang_pred != "und"


def test_mixture_finds_both_languages(sample):
    profiles = languages.learn_profiles(sample)
    parts = [sample.where(f"lang = '{lang}' and n_chars > 2000").orderBy("doc_id").first().text[:1500] for lang in ("en", "de")]
    mixed = sample.sparkSession.createDataFrame([(1, " ".join(parts))], "doc_id long, text string")
    assert {x.lang for x in languages.identify(mixed, profiles).first().languages} == {"en", "de"}


def test_licences(spark):
    rows = [
        (0, "Released under the MIT License. Cc by-nc!"),
        (1, "This work is licensed under the GNU General Public License, version 3."),
        (2, "the terms of the night were kind"),
        (3, None),
        (4, "Licensed under CC BY 4.0"),
    ]
    found = by_id(licences.scan(spark.createDataFrame(rows, "doc_id long, text string")))
    assert (found[0].base_labels, found[0].n_base, found[0].first_word, found[0].last_word) == ("cc-by-nc,mit", 2, 1, 5)
    assert [found[i].labels for i in range(1, 5)] == ["gpl-3", "", "", "cc-by"]
    assert found[3].n_words == 0 and found[3].first_word is None


def test_licence_headers_and_paragraphs(spark):
    gnu = (
        "This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License "
        "as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    )
    quoted = [
        ("agpl-3", gnu.format("program", "Affero ", 3)),
        ("lgpl-2.1", gnu.format("library", "Lesser ", "2.1")),
        ("lgpl-3", gnu.format("program", "Lesser ", 3)),
        ("gpl-3", gnu.format("program", "", 3)),
        ("gpl-2", gnu.format("program", "", 2)),
        ("mit", "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."),
        ("bsd", "Neither the name of Example Ltd nor the names of its contributors may be used to endorse or promote products "
                "derived from this software without specific prior written permission."),
        ("isc", 'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL '
                "IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, "
                "OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF "
                "CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."),
        ("mpl-2", "You may not remove or alter the substance of any license notices (including copyright notices, patent notices, disclaimers "
                  "of warranty, or limitations of liability) contained within the Source Code Form of the Covered Software, except that You may "
                  "alter any license notices to the extent required to remedy known factual inaccuracies."),
    ]
    rows = [(i, f"{STORY}{text} {STORY}") for i, (_, text) in enumerate(quoted)]
    found = by_id(licences.scan(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [found[i].labels for i in range(len(quoted))] == [label for label, _ in quoted]


def test_fingerprints(odd):
    found = by_id(fingerprints.compare_texts(odd.withColumnRenamed("lang", "other"), "text", ["other"]))
    assert found[9].fingerprint == found[10].fingerprint and found[0].fingerprint == found[1].fingerprint == ""
    a, b = np.arange(10, dtype=np.uint64), np.arange(5, 15, dtype=np.uint64)
    assert fingerprints.pruned_jaccard(a, b, 0.1) == pytest.approx(1 / 3) and fingerprints.pruned_jaccard(a, b[:1], 0.5) == 0


def test_empty_tables_and_clashing_columns(spark, empty, odd):
    folder = new_output_dir(spark, "test-tokens")
    token_files.write_token_files(empty, folder, WORD, 1)
    profiles = languages.learn_profiles(empty)
    results = [
        token_files.read_token_files(spark, folder), bpe.round_trip(empty, BYTE), near_duplicates.near_duplicates(empty),
        line_dedup.remove_repeated_passages(empty), quality.quality_rules(empty, PIECE), packing.pack_documents(empty, WORD, 1),
        toxicity.score(empty, None), languages.identify(empty, profiles), licences.scan(empty),
        fingerprints.compare_texts(empty, "text", ["lang"]),
    ]
    assert [r.count() for r in results] == [0] * len(results)
    replaced = annotate(odd, "score long", lambda texts: [pa.array([1] * len(texts), pa.int64())])
    assert sorted(replaced.columns) == sorted(odd.columns) and {r.score for r in replaced.collect()} == {1}
    assert line_dedup.remove_repeated_passages(odd).count() == len(ODD) + 1


def test_pipeline_keeps_clean_documents(spark, data_root):
    import corpus_pipeline

    packed = corpus_pipeline.run(spark, os.path.join(data_root, "sf0.001"))
    assert packed.select("doc_id").distinct().count() > 120 and packed.where("length > 4096").isEmpty()
