"""Corpus operators on small rows that the tests make up, odd ones included."""

from __future__ import annotations

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pitwall.llm import decontaminate, embeddings, language, main_text, packing
from pitwall.llm import piece_sampling, pseudonyms, simhash, url_filter

random = np.random.default_rng(8)
WORDS = ["".join(random.choice(list("abcdefghij"), 5)) for _ in range(400)]
TEXT = "doc_id long, text string, source string, fingerprint string"


def prose(n: int) -> str:
    return " ".join(random.choice(WORDS, n))


def documents(spark, texts):
    """Rows with a null id, a repeated row and a column whose name clashes with results."""
    rows = [(i, t, "s", "x") for i, t in enumerate(texts)] + [(None, "no id", "s", "x"), (0, texts[0], "s", "x")]
    return spark.createDataFrame(rows, TEXT)


def groups(ids, linked):
    """Smallest id reachable, by brute force over all pairs."""
    label = np.array(ids)
    while True:
        low = np.where(linked, label[None, :], max(ids) + 1).min(axis=1)
        if (low == label).all():
            return dict(zip(ids, label.tolist()))
        label = low


def test_simhash_groups_equal_brute_force(spark):
    base = prose(300)
    texts = [base, base.upper(), base + " end", prose(300), prose(50), "", None, "one two", " \t\n"]
    texts += [base.replace(w, "changed") for w in WORDS[:30]] + [prose(40) for _ in range(300)]
    found = simhash.near_duplicates(documents(spark, texts)).where("doc_id is not null").distinct().collect()
    values = np.array([r.fingerprint for r in found], np.int64).view(np.uint64)
    ids = [r.doc_id for r in found]
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= 4
    assert {r.doc_id: r.component_id for r in found} == groups(ids, near)
    assert {r.fingerprint for r in found if r.doc_id in (5, 6, 8)} == {0}


def test_near_duplicate_removal_keeps_a_row_of_every_group(spark):
    a, b, c, d, e = (prose(200) for _ in range(5))
    rows = [(None, a), (None, b), (None, b), (7, c), (7, d), (3, e), (2, e), (None, e), (2, e)]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, [(None, a), (None, b), (7, c), (7, d), (2, e)]))


def test_vantage_point_trees_find_every_close_pair():
    centres = random.integers(0, 2**63, 1500, dtype=np.uint64)
    flips = np.bitwise_or.reduce(np.uint64(1) << random.integers(0, 64, (4, 1500)).astype(np.uint64))
    values = np.concatenate([centres, centres ^ flips])
    leaves = [set(x.tolist()) for band in (0x3FFFFF, 0x1FFFFF << 22, 0x1FFFFF << 43) for x in simhash._leaves(values, np.uint64(band), 1)]
    assert len(leaves) > 6
    assert all(any(i in leaf and i + 1500 in leaf for leaf in leaves) for i in range(1500))


def test_embedding_links_equal_brute_force(spark):
    centres = random.normal(size=(40, 16))
    vectors = np.concatenate([random.normal(size=(200, 16)), np.repeat(centres, 10, axis=0) + random.normal(size=(400, 16)) * 0.25])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors.astype(np.float32))]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, []), (905, rows[0][1])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = {r.vec_id: r for r in embeddings.near_duplicates(table).collect()}
    unit = embeddings.unit_rows([r[1] for r in rows] + [rows[0][1]])
    ids = [r[0] for r in rows] + [905]
    near = unit @ unit.T >= 0.9
    assert [found[i].n_links for i in ids] == (near.sum(axis=1) - 1).tolist()
    assert {i: found[i].component_id for i in ids} == groups(ids, near)
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i in range(900, 905))


def test_links_across_the_blocks_of_a_dense_shard(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", 400)
    draw = np.random.default_rng(6)
    vectors = np.repeat(draw.normal(size=(600, 32)), 4, axis=0) + draw.normal(size=(2400, 32)) * 0.2
    vectors[:, 0] += 6
    rows = [(i, v.tolist()) for i, v in enumerate(vectors.astype(np.float32))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = embeddings.near_duplicates(table, 0.95).cache()
    unit = embeddings.unit_rows([r[1] for r in rows])
    near = unit @ unit.T >= 0.95
    assert [r.n_links for r in found.orderBy("vec_id").collect()] == (near.sum(axis=1) - 1).tolist()
    assert {r.vec_id: r.component_id for r in found.collect()} == groups(range(2400), near)
    assert embeddings.audit_recall(table, found, 0.95) == 1.0


def test_pseudonyms_keep_formats_and_links(spark):
    card, other = "4111 1111 1111 1111", "5500005555555559"
    # Addresses, numbers and names below are invented.
    texts = [f"pay {card}, or {other}.", f"again {card}", "4111 1111 1111 1112 fails its sum", "born 1999-02-28 not 1999-02-31",
             "from 10.0.0.255 or 999.1.1.1", "ann@mail.example and +1 (555) 123-4567", None, "", "plain text 42", "x" * 100_000]
    result = pseudonyms.pseudonymise(documents(spark, texts), "k")
    rows = {r.doc_id: r for r in result.distinct().collect()}
    assert result.columns == ["doc_id", "text", "source", "fingerprint", "n_replaced"]
    swapped = rows[1].text.removeprefix("again ")
    assert rows[0].text.startswith(f"pay {swapped}, or ") and swapped != card and other not in rows[0].text
    digits = [int(c) for c in swapped if c.isdigit()][::-1]
    assert sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0
    assert rows[3].text.endswith("not 1999-02-31") and "1999-02-28" not in rows[3].text
    assert "10.0.0.255" not in rows[4].text and rows[4].text.endswith("or 999.1.1.1")
    assert "ann@" not in rows[5].text and "123-4567" not in rows[5].text and "+1 (" in rows[5].text
    assert [rows[i].text for i in (2, 6, 7, 8, 9)] == [texts[i] for i in (2, 6, 7, 8, 9)]


def test_cards_are_found_beside_other_digits(spark):
    card, other = "4111 1111 1111 1111", "5500005555555559"
    # The card numbers are the usual invented ones for tests.
    texts = [f"{card} 12/27", "4111111111111111 123", "2 4111111111111111", f"12345 {card}", f"{card} {other}", f"{card} 1999-02-28",
             "4111 1111 1111 1112 12", "1 2 3 4 5 6 7 8 9 10 11 12 13 14 15 16 17 18 19 20 21 22", f"{card}, {'12 345 ' * 20_000}"]
    rows = {r.doc_id: r for r in pseudonyms.pseudonymise(documents(spark, texts), "k").distinct().collect() if r.doc_id is not None}
    alone = pseudonyms.pseudonymise(documents(spark, [card]), "k").first().text
    assert rows[0].text == f"{alone} 12/27" and rows[3].text == f"12345 {alone}"
    assert rows[1].text == f"{alone.replace(' ', '')} 123" and rows[2].text == f"2 {alone.replace(' ', '')}"
    assert rows[4].text.startswith(alone) and other not in rows[4].text and "1999-02-28" not in rows[5].text
    assert [rows[i].n_replaced for i in range(8)] == [1, 1, 1, 1, 2, 2, 0, 0]
    assert [rows[i].text for i in (6, 7)] == texts[6:8] and rows[8].text.startswith(f"{alone}, 12")


def test_phones_and_dates_of_other_countries(spark):
    # The numbers and dates are invented.
    phones = ["+44 20 7946 0958", "+49 30 1234567", "+33 1 23 45 67 89", "+44 (0)20 7946 0958", "+442079460958"]
    dates = ["28/02/1999", "28.2.1999", "28-02-1999", "02/28/1999", "1999-02-28"]
    kept = ["31/02/1999", "version 1.2.3", "+1234567", "45/13/1999"]
    rows = pseudonyms.pseudonymise(spark.createDataFrame([(i, f"at {t}, then") for i, t in enumerate(phones + dates + kept)], "doc_id long, text string"), "k")
    new = [r.text[3:-6] for r in rows.orderBy("doc_id").collect()]
    shape = lambda t: "".join("0" if c.isdigit() else c for c in t)
    assert all(a != b and shape(a) == shape(b) and a[:3] == b[:3] for a, b in zip(phones, new))
    day, month, year = new[5].split("/")
    assert new[5] not in dates and new[7:10] == [f"{day}-{month}-{year}", new[8], f"{year}-{month}-{day}"]
    assert new[6] == f"{int(day)}.{int(month)}.{year}" and new[8] == f"{month}/{day}/{year}"
    assert new[10:] == kept


def test_feistel_is_a_permutation(spark):
    moved = spark.range(27 * 10).select(pseudonyms.feistel(F.col("id"), F.lit(27), F.lit(10), "k", "t").alias("x"))
    assert sorted(r.x for r in moved.collect()) == list(range(270))


def test_sampled_pieces_decode_to_the_text_and_repeat(spark):
    texts = [prose(200), "", None, " two  spaces\n\nlines ▁ ", "Ünïcode 漢字 🙂 \x00 end", "y" * 50_000, " "]
    table, model = documents(spark, texts), piece_sampling.read_model()
    first = piece_sampling.encode(table, F.col("doc_id"), model).orderBy("doc_id").collect()
    again = piece_sampling.encode(table.repartition(5), F.col("doc_id"), model).orderBy("doc_id").collect()
    assert sorted(map(str, first)) == sorted(map(str, again))
    assert all(r.lossless for r in first if r.n_pieces is not None) and sum(r.n_pieces is None for r in first) == 1


def test_sampling_follows_path_probabilities():
    lattice = piece_sampling.lattice(piece_sampling.read_model(), 1.0)
    ids, counts = lattice.sample([b" the"] * 20_000, np.arange(20_000))
    drawn = np.split(ids, np.cumsum(counts)[:-1])
    weight = {}
    for path in {tuple(d.tolist()) for d in drawn}:
        weight[path] = np.exp(lattice.log_p[list(path)].sum())
    top = max(weight, key=weight.get)
    share = np.mean([tuple(d.tolist()) == top for d in drawn])
    assert share == pytest.approx(weight[top] / sum(weight.values()), abs=0.02)


def test_packing_loses_nothing(spark):
    texts = [prose(30), prose(900), "", None, "a  b   c \n\n d ", "<|endoftext|>"]
    ranks = packing.read_ranks()
    encoding = packing.WordEncoder(ranks).encoding
    parts = {}
    for r in packing.pack(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), ranks, width=64).collect():
        ids, positions = np.frombuffer(r.token_ids, "<u2"), np.frombuffer(r.position_ids, "<u2")
        assert len(ids) == len(positions) == 64 >= r.cu_seqlens[-1]
        for d, offset, a, b in zip(r.doc_ids, r.doc_offsets, r.cu_seqlens, r.cu_seqlens[1:]):
            assert positions[a:b].tolist() == list(range(b - a))
            parts.setdefault(d, []).append((offset, ids[a:b].tolist()))
    for i, text in enumerate(texts):
        assert sum((p for _, p in sorted(parts[i])), []) == [*encoding.encode_ordinary(text or ""), len(ranks)]


def test_best_fit_decreasing_equals_plain_search():
    sizes = random.integers(1, 51, 300).tolist()
    rooms = []
    for size in sorted(sizes, reverse=True):
        fitting = [r for r in rooms if r >= size]
        rooms.append((min(fitting) if fitting else 50) - size)
        if fitting:
            rooms.remove(min(fitting))
    rows = packing.best_fit_decreasing(sizes, 50)
    assert sorted(i for r in rows for i in r) == list(range(300))
    assert sorted(50 - sum(sizes[i] for i in r) for r in rows) == sorted(rooms)


def test_bit_parallel_distance_equals_dynamic_programming():
    for _ in range(60):
        item, window = ("".join(random.choice(list("abc"), n)) for n in random.integers(1, 90, 2))
        row = [0] * (len(window) + 1)
        for i, c in enumerate(item, 1):
            old, row = row, [i]
            for j, d in enumerate(window, 1):
                row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (c != d)))
        assert decontaminate.best_match(item, window)[0] == min(row)


def test_contamination_survives_edits(spark):
    items = [prose(30), prose(30), None, ""]
    edited = items[0][:50] + "XY" + items[0][53:]
    texts = [prose(50) + " " + edited.upper() + " " + prose(9), prose(80), None, "", items[1]]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontaminate.contaminated(documents(spark, texts), benchmark).distinct().collect()
    assert {(r.doc_id, r.item_id): r.distance for r in found} == {(0, 0): 3, (4, 1): 0}


def test_removal_of_contaminated_rows_needs_no_id(spark, tmp_path):
    item, clean, other = prose(30), prose(60), prose(60)
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, f"{clean} {item}", None), (None, clean, 5), (7, item.upper(), 2**60 + 1), (7, other, 2**60 + 1), (8, None, None), (8, "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    kept = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path))
    assert kept.schema == docs.schema and sorted(map(str, map(tuple, kept.collect()))) == sorted(str(r) for i, r in enumerate(rows) if i not in (0, 2))
    assert corpus_pipeline.drop_contaminated(spark, docs.limit(0), str(tmp_path)).count() == 0


def test_secrets_without_a_digit_are_replaced(spark):
    # The keys are invented for the test.
    secrets = ["AKIA" + "QWERTYUIOPASDFGH", "ghp_" + "abcdefghij" * 3 + "abcdef", "abcdef" * 5 + "ab"]
    rows = pseudonyms.pseudonymise(spark.createDataFrame([(i, f"key {x} end") for i, x in enumerate(secrets)], "doc_id long, text string"), "k").collect()
    assert all(r.n_replaced == 1 and secrets[r.doc_id] not in r.text for r in rows)


def test_signs_are_no_letters(spark):
    model = language.ByteGru.train(["der hund", "the dog"], ["de", "en"])
    found = language.with_language(spark.createDataFrame([(0, "½ ² Ⅷ 5"), (1, "ª"), (2, "漢")], "doc_id long, text string"), model)
    assert [r.lang_pred == "und" for r in found.orderBy("doc_id").collect()] == [True, False, False]


@pytest.mark.parametrize("unit", ["<div>", "<!--", "<a ", "<p", "<li>", "</x>", "<?"])
def test_hostile_pages_take_linear_time(unit):
    """A megabyte of one piece of markup, which a search for its end from every place would never finish."""
    began = time.perf_counter()
    main_text.Page("<article><p>kept</p>" + unit * (1_000_000 // len(unit)))
    assert time.perf_counter() - began < 30


def test_only_line_breaks_part_words():
    found = main_text.extract(["<article><p>" + "Super<wbr>long words here, and more of them.<br>Next one. " * 9 + "</article>"], main_text.trained_trees())[0]
    assert found.startswith("Superlong words here, and more of them. Next one.")


def test_url_rules_and_models(spark):
    good = [(i, f"https://a{i}.example.org/en/2{i}") for i in range(60)]
    bad = [(100 + i, f"https://b{i}.example.com/de/{i}") for i in range(60)]
    odd = [(500, None), (501, ""), (502, "no scheme"), (503, "HTTP://EN.Example.ORG/en/1?q#f"), (504, "x://example.net/de/9")]
    found = {r.page_id: r for r in url_filter.judge(spark.createDataFrame(good + bad + odd, "page_id long, url string")).collect()}
    assert (found[1].rule, found[1].verdict, found[101].rule, found[101].verdict) == ("org/", "allow", "com/de/", "block")
    assert (found[503].host, found[503].path, found[503].rule) == ("en.example.org", "/en/1", "example.org/en/1")
    assert all((found[i].host, found[i].path, found[i].rule) == ("", "", None) for i in (500, 501, 502))
    assert found[504].verdict == "block" and {r.verdict for r in found.values()} == {"allow", "block"}


def test_language_gradients_and_held_out_accuracy(spark):
    texts = ["der hund und die katze gehen nach hause", "the dog and the cat are going home"] * 3
    model = language.ByteGru.train(texts, ["de", "en"] * 3)
    x, rows = language.windows(texts)
    label, size = rows % 2, 1e-2
    loss = lambda: -np.log(model.positions(x)[:, np.arange(len(x)), label].T[x > 0]).mean()
    gradient = model.gradients(x, label)
    for name in ("on0", "on1", "out", "shift"):
        w = model.weights[name]
        w += np.float32(size)
        above = loss()
        w -= np.float32(2 * size)
        below = loss()
        w += np.float32(size)
        assert gradient[name].sum() == pytest.approx((above - below) / (2 * size), abs=2e-3)
    found = language.with_language(documents(spark, ["die katze und der hund", "123 !", None, "", "the cat and the dog"]), model)
    assert [r.lang_pred for r in found.limit(5).collect()] == ["de", "und", "und", "und", "en"]


def test_main_text_of_unseen_examples():
    model, unseen = main_text.trained_trees(), np.random.default_rng(77)
    right = total = 0
    for _ in range(100):
        page = main_text.Page(main_text.example_page(unseen))
        for n in reversed(page.nodes[1:]):
            page.nodes[n.parent].marked |= n.marked
        keep = main_text.kept_nodes(page.nodes, model.score(np.array(main_text.features(page.nodes), float)).tolist())
        right += sum(k == n.marked for k, n in zip(keep, page.nodes))
        total += len(keep)
    assert right / total > 0.95
    html = "<body><nav><a href=x>Home</a></nav><article><h1>A &amp; B</h1><p>One,\n two.<p>Three.</article><footer>End</footer>"
    assert main_text.extract([html, None, "", "<"], model)[:3] == ["A & B\n\nOne, two.\n\nThree.", "", ""]


def test_all_siblings_count_on_a_flat_page():
    nodes = main_text.Page("<body>" + "<div>a</div>" * 60 + "<p>b</p>" * 100).nodes
    alike = {n.tag: row[13] for n, row in zip(nodes, main_text.features(nodes))}
    assert (alike["div"], alike["p"]) == (60, 100)
