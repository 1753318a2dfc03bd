"""Document operators against plain-Python versions, on rows that the tests make up."""

import collections
import math
import os
import random
import re
import zipfile

import numpy as np
import pytest

from tidepool.llm import (
    archives, class_ngrams, decontamination, language_id, near_duplicates, packing, private_data,
    similar_vectors, tokens, toxicity, training_order,
)
from tidepool.llm.storage import keep, new_folder, open_path

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def words_of(text):
    return WORD.findall((text or "").encode().lower())


def made_up(seed, count, vocabulary="abcdefghijklmnopqrstuvwxyz"):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(vocabulary, k=rng.randint(2, 6))) for _ in range(count))


ODD = [(900, None), (901, ""), (902, " \t "), (903, "one"), (904, "one"), (None, "no id at all"), (905, "Élan É"), (905, "Élan É")]


def documents(spark, rows):
    rows = [(i, t, "kept", n) for n, (i, t) in enumerate(rows)]
    return spark.createDataFrame(rows, "doc_id long, text string, node string, value int")


def sets_of(text, size):
    words = words_of(text)
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_near_duplicates_equal_brute_force(spark):
    base = made_up(1, 120).split()
    rows = list(ODD)
    rng = random.Random(2)
    for i in range(60):  # a group longer than a short list, drifting away from its origin
        rows.append((i, " ".join(base)))
        base[rng.randrange(len(base))] = f"w{i}"
    rows += [(100 + i, made_up(3, 20) + " " + made_up(50 + i, 30)) for i in range(30)]
    found = near_duplicates.group_near_duplicates(documents(spark, rows), words=3, percent=85).collect()
    sets, label = [sets_of(t, 3) for _, t in rows], list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 85 * len(sets[a] | sets[b]) and label[a] != label[b]:
                old, new = label[a], label[b]
                label = [new if x == old else x for x in label]
    smallest = {x: min((rows[i][0] for i in range(len(rows)) if label[i] == x and rows[i][0] is not None), default=None) for x in label}
    expected = collections.Counter((i, len(s), smallest[x]) for (i, _), s, x in zip(rows, sets, label))
    assert collections.Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == expected


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicates.group_near_duplicates(documents(spark, [])).count() == 0


def test_language_model_base_scores(spark):
    rows = ODD + [(i, made_up(i % 7, 40, "abcd")) for i in range(60)]
    table = documents(spark, rows).selectExpr("doc_id", "text", "doc_id % 3 != 0 AS learned")
    counts = collections.Counter(w for i, t in rows if i is not None and i % 3 for w in [*words_of(t), None])
    size = math.log10(sum(counts.values()) + len(counts) + 1)
    expected = collections.Counter()
    for i, text in rows:
        own = [*words_of(text), None]
        expected[i, len(own), sum(w in counts for w in own), round(sum(math.log10(counts[w] + 1) - size for w in own), 6)] += 1
    found = class_ngrams.score(table).collect()
    assert collections.Counter((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in found) == expected
    assert sum(r.score for r in found) > sum(r.base_score for r in found)


@pytest.mark.parametrize("frequent_share", [class_ngrams.FREQUENT_SHARE, class_ngrams.CLUSTERED_SHARE])
def test_words_too_rare_to_cluster_are_classed_by_their_neighbours(spark, monkeypatch, frequent_share):
    monkeypatch.setattr(class_ngrams, "FREQUENT_SHARE", frequent_share)
    # Each of 6,000 words is used three times, in the place of one of two frequent words; all end in the same letter.
    uses = [f"{'ab'[i % 2]}1 w{i}x {'ab'[i % 2]}2" for i in range(6000)] * 3 + ["a1 often a2", "b1 usual b2"] * 1000
    random.Random(1).shuffle(uses)
    rows = [(i, " ".join(uses[i::600]), True) for i in range(600)]
    rows += [(1000 + i, f"a1 w{i}x a2", False) for i in range(40)]
    table = spark.createDataFrame(rows, "doc_id long, text string, learned boolean")
    gain = {r.doc_id - 1000: r.score - r.base_score for r in class_ngrams.score(table).collect() if not r.learned}
    assert min(gain[i] for i in range(0, 40, 2)) > max(gain[i] for i in range(1, 40, 2)) + 1


def test_private_data_in_usual_and_unusual_forms(spark):
    text = "é write a.b@c-d.org or 10.0.0.256 10.0.0.1, 4111 1111 1111 1111 4111 1111 1111 1112 +1 (555) 010-9999."
    found = private_data.find(documents(spark, [*ODD, (1, text)]), None).where("doc_id = 1").first()
    assert [(kind, text[int(a) : int(b)]) for kind, a, b in (s.split(":") for s in found.base_spans.split(","))] == [
        ("email", "a.b@c-d.org"), ("ip", "10.0.0.1"), ("phone", "+1 (555) 010-9999"),
    ]  # the two card numbers form one run of digits, which is too long
    assert private_data.hidden("to x@y.zz now", None) == "to <email> now"
    card = [(i, f"card {4111111111111111 if i % 2 else 4111111111111112} end {i}") for i in range(200)]
    model = private_data.train(documents(spark, card))
    assert private_data.spans_of("card 4111.1111.1111.1111 end", model)[1] == [(2, 5, 24)]
    assert private_data.spans_of("card 4111.1111.1111.1112 end", model)[1] == []


def test_languages_of_held_out_texts(spark):
    letters = {"xx": "abcdefgh", "yy": "mnopqrst"}
    rows = [(made_up(i, 30, letters[lang]), lang) for lang in letters for i in range(60)] + [(None, "xx"), ("abc", None)]
    model = language_id.train(spark.createDataFrame(rows, "text string, lang string"))
    tests = [(i, made_up(1000 + i, 10, letters["yy"])) for i in range(5)] + [(8, None), (9, "12 !")]
    found = {r.doc_id: (r.lang_pred, r.score) for r in language_id.predict(documents(spark, tests), model).collect()}
    assert [found[i][0] for i in range(5)] == ["yy"] * 5 and found[8] == found[9] == ("und", 0.0)


def test_copies_of_a_text_are_learned_from_once(spark, monkeypatch):
    learned = []
    fit, boost = language_id.follow_the_leader, private_data.boost
    monkeypatch.setattr(language_id, "follow_the_leader", lambda examples, *a: learned.extend(examples) or fit(examples, *a))
    texts = spark.createDataFrame([(made_up(i, 30), "xx") for i in range(60)] * 30, "text string, lang string")
    language_id.train(texts, per_language=20)
    assert len({at.tobytes() + values.tobytes() for at, values in learned}) == len(learned) == 16  # a fifth is kept aside
    sizes = []
    monkeypatch.setattr(private_data, "boost", lambda rows, labels: sizes.append(len(rows)) or boost(rows, labels))
    # Made-up card numbers, valid and not.
    cards = [(i, f"card {4111111111111111 if i % 2 else 4111111111111112} end {i}") for i in range(40)]
    private_data.train(documents(spark, cards))
    private_data.train(documents(spark, cards * 10))
    assert sizes[0] == sizes[1]


def test_toxic_words_are_learned_from_positives_and_unlabelled_text(spark):
    clean = [(i, made_up(i, 40, "abcde")) for i in range(300)]
    toxic = [(i, f"{t} vile nasty") for i, t in clean[:60]]
    model = toxicity.train(documents(spark, toxic), documents(spark, clean[60:] + toxic[:20]), 0.08)
    found = {r.doc_id: r for r in toxicity.score(documents(spark, [(1, "a vile nasty text"), (2, made_up(999, 40, "abcde")), (3, None)]), model).collect()}
    assert [found[i].predicted for i in (1, 2, 3)] == [1, 0, 0]


def test_toxic_words_count_over_all_texts_not_only_the_fitted_ones(spark):
    clean = [(i, made_up(i, 40, "abcde")) for i in range(1500)]
    # Made-up words: each of 20 marks 15 of 300 toxic texts, so that few of the 30 fitted ones have it.
    toxic = [(i, f"{t} vile{i % 20}") for i, t in clean[:300]]
    model = toxicity.train(documents(spark, toxic), documents(spark, clean[300:] + toxic[:100]), 0.08, most=30)
    tests = [(i, f"{made_up(5000 + i, 40, 'abcde')} vile{i}") for i in range(20)] + [(100 + i, made_up(6000 + i, 40, "abcde")) for i in range(20)]
    found = {r.doc_id: r.predicted for r in toxicity.score(documents(spark, tests), model).collect()}
    assert sum(found[i] for i in range(20)) == 20 and sum(found[100 + i] for i in range(20)) == 0


def test_benchmark_passages(spark):
    item = made_up(5, 40)
    items = spark.createDataFrame([(1, item), (2, "too short"), (3, None)], "item_id long, text string")
    edited = item.split()
    edited[20] = "other"
    rows = ODD + [(1, f"{made_up(6, 50)} {item.upper()}, {made_up(7, 9)}"), (2, " ".join(edited[:20]) + " " + made_up(8, 90)), (3, made_up(9, 200))]
    found = decontamination.find_passages(documents(spark, rows), items).collect()
    assert [(r.doc_id, r.item_id, r.similarity) for r in found] == [(1, 1, 1.0)]
    near = " ".join([*edited[1:20], item.split()[20], *edited[21:]])
    assert [r.doc_id for r in decontamination.find_passages(documents(spark, [(4, near)]), items).collect()] == [4]


def most_similar_window(words, item, size=5):
    """The greatest weighted similarity of ``item`` to any window of ``words`` of its length."""
    shingles = lambda own: collections.Counter(tuple(own[i : i + size]) for i in range(len(own) - size + 1))
    wanted, best = shingles(item), 0
    for start in range(max(1, len(words) - size + 1)):
        own = shingles(words[start : start + len(item)])
        best = max(best, (own & wanted).total() / (own | wanted).total())
    return best


def test_benchmark_passages_equal_brute_force(spark):
    rng = random.Random(11)
    # Made-up items; the first three begin alike, so that documents share shingles with several.
    items = [(i, " ".join([made_up(20, 12 * (i < 3)), made_up(30 + i, 60 + i)]).strip()) for i in range(6)]
    rows = []
    for i in range(90):
        words = items[i % 6][1].split()
        for _ in range(i // 18):  # from no edit to four
            at = rng.randrange(len(words))
            words[at : at + rng.randint(0, 1)] = ["edited"] * rng.randint(0, 1)
        rows.append((i, " ".join([made_up(100 + i, rng.randint(0, 30)), *words, made_up(300 + i, rng.randint(0, 30))])))
    best = {(i, n): most_similar_window(text.split(), item.split()) for i, text in rows for n, item in items}
    expected = {pair: pytest.approx(score) for pair, score in best.items() if score >= 0.8}
    table = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_passages(documents(spark, rows), table).collect()
    assert 40 < len(expected) < 90 and {(r.doc_id, r.item_id): r.similarity for r in found} == expected


def test_packing_places_every_piece_once(spark):
    rows = ODD + [(i, made_up(i, random.Random(i).randint(1, 900))) for i in range(40)]
    pieces = keep(tokens.token_pieces(documents(spark, rows), TOKENIZER, most=256), "pieces")
    packed = packing.pack(pieces, ["doc_id", "piece"], capacity=256).collect()
    assert len(packed) == pieces.count() and sum(r.length for r in packed) == sum(len(r.ids) // 4 for r in packed)
    places = collections.defaultdict(list)
    for r in packed:
        places[r.sequence_id].append((r.offset, r.length))
    for own in places.values():
        ends = [0, *np.cumsum([length for _, length in sorted(own)]).tolist()]
        assert [offset for offset, _ in sorted(own)] == ends[:-1] and ends[-1] <= 256
    assert len(places) <= 1.05 * sum(r.length for r in packed) / 256 + 1


def test_token_ids_agree_with_the_tokenizer_file():
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(TOKENIZER)
    for text in ["", "It's  a\ttest\n\n 123 é世界 🙂", "x<|endoftext|>y", "a" * 500]:
        found = tokens.load_encoding(TOKENIZER).encode(text, allowed_special="all")
        assert found == whole.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("size", [1, 2, 5, 1000, 4097])
def test_training_order_is_a_permutation(size):
    numbers = np.arange(size)
    slots = training_order.permute(numbers, size, key=7)
    assert sorted(slots) == list(numbers)
    assert (training_order.permute(slots, size, key=7, backwards=True) == numbers).all()


def test_sequences_are_read_back_from_any_slot(spark):
    rows = [(i, made_up(i, 60)) for i in range(20)]
    pieces = keep(tokens.token_pieces(documents(spark, rows), TOKENIZER, most=32, id_type="<u2"), "pieces")
    slotted = keep(training_order.assign_slots(pieces, key=3), "slotted")
    folder = new_folder(spark, "shards")
    written = training_order.write_shards(slotted, folder, most=32, per_shard=16).collect()
    expected = {r.slot: r.ids for r in slotted.collect()}
    assert sorted(r.slot for r in written) == sorted(expected) == list(range(len(expected)))
    found = training_order.read_slots(folder, 10, 30, most=32, per_shard=16)
    assert [ids.tobytes() for ids in found] == [bytes(expected[slot]) for slot in range(10, 40)]


def test_pages_round_trip_through_packages(spark):
    rows = [(1, "u", "a" * 100), (2, "u\r\nx", "a" * 100), (3, None, "b"), (4, "u", "b"), (5, "u", None), (6, "u", "é\r\n\r\n" * 50)]
    found = {r.page_id: r for r in archives.archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {i: r.refers_to for i, r in found.items()} == {1: None, 2: 1, 3: None, 4: None, 5: None, 6: None}
    assert bytes(found[6].payload).decode() == rows[5][2] and found[2].payload is None
    assert found[2].payload_digest == found[1].payload_digest and found[5].payload_bytes == 0


def test_members_of_a_package_with_wide_sizes(tmp_path):
    name = str(tmp_path / "wide.zip")
    with zipfile.ZipFile(name, "w") as package:
        with package.open("one", "w", force_zip64=True) as member:
            member.write(b"first")
        package.writestr("two", b"second")
    files, path = open_path(name)
    with files.open_input_file(path) as file:
        found = archives.members(file, file.size())
        assert {n: archives.read_at(file, *place) for n, place in found.items()} == {"one": b"first", "two": b"second"}


@pytest.mark.parametrize("per_key, block_rows", [(similar_vectors.VECTORS_PER_KEY, similar_vectors.BLOCK_ROWS), (40, 30)])
def test_vector_links_equal_brute_force(spark, monkeypatch, per_key, block_rows):
    # The second case needs several keys, and several blocks for most of their values.
    monkeypatch.setattr(similar_vectors, "VECTORS_PER_KEY", per_key)
    monkeypatch.setattr(similar_vectors, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(0)
    centres = rng.standard_normal((10, 16))
    vectors = [(centres[i % 10] + 0.35 * rng.standard_normal(16)).astype(np.float32).tolist() for i in range(300)]
    vectors += [vectors[0], vectors[0], [2 * x for x in vectors[1]]]
    units = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    close = units @ units.T >= 0.9
    odd = [None, [], [0.0] * 16, [None, *vectors[0][1:]], [float("nan"), *vectors[0][1:]]]
    table = spark.createDataFrame(list(enumerate([*vectors, *odd])), "vec_id long, embedding array<float>")
    found = sorted(similar_vectors.link_vectors(table).collect())
    assert [r.n_links for r in found] == [*(close.sum(axis=1) - 1), *[0] * len(odd)]
    reach = close
    while (more := reach @ reach).sum() > reach.sum():
        reach = more
    assert [r.component_id for r in found] == [*reach.argmax(axis=1), *range(len(vectors), len(vectors) + len(odd))]
