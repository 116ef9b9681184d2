"""Token alignment, page texts and the Merkle manifest, on rows made up for the tests."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starforge.llm import labelled_pages, merkle_manifest, page_text, token_alignment

TEXTS = [None, "", " ", "one", "naïve café\n\n\tdéjà vu", "  two  blanks ", "日本語 text", "a▁b", "x" * 3000,
         "<|endoftext|> </s>", "ﬁne № 5", *["The quick brown fox jumps over unbelievable hedgehogs."] * 3]
SCHEMA = "doc_id long, text string, groups string, source string, proof string, `a b` int"


@pytest.fixture(scope="module")
def documents(spark):
    """Rows with NULL and repeated ids, and columns whose names the operators use themselves."""
    rows = [(None if k == 4 else k // 2, text, "g", None if k % 3 == 0 else f"s{k % 3}", "p", 1)
            for k, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def plain_groups(text, byte_tokenizer, piece_model):
    """Groups found by walking through both token lists side by side."""
    letters = token_alignment.byte_letters()
    names = {number: token for token, number in byte_tokenizer.get_vocab().items()}

    def piece(number):
        name = piece_model.id_to_piece(number)
        return bytes([int(name[1:-1], 16)]) if piece_model.is_byte(number) else name.replace("▁", " ").encode()

    a = [(i, bytes(letters[x] for x in names[i]))
         for i in byte_tokenizer.encode(f" {text}", add_special_tokens=False).ids]
    b = [(i, piece(i)) for i in piece_model.encode(text or "")]
    if not text or any(b"".join(x for _, x in side) != f" {text}".encode() for side in (a, b)):
        return []
    groups, ends = [([], [])], [0, 0]
    while a or b:
        side = 0 if ends[0] <= ends[1] and a else 1
        number, content = (a, b)[side].pop(0)
        groups[-1][side].append(number)
        ends[side] += len(content)
        if ends[0] == ends[1]:
            groups.append(([], []))
    return groups[:-1]


def test_alignment_matches_a_walk_through_both_lists(documents):
    folder = os.environ["TOKENIZER_DIR"]
    byte_tokenizer = Tokenizer.from_file(os.path.join(folder, token_alignment.BYTE_TOKENIZER))
    byte_tokenizer.encode_special_tokens = True
    piece_model = SentencePieceProcessor(model_file=os.path.join(folder, token_alignment.PIECE_MODEL))
    wanted = [plain_groups(text, byte_tokenizer, piece_model) for text in TEXTS]
    found = token_alignment.align_tokens(documents).collect()
    assert Counter(str([(g.a, g.b) for g in r.groups]) for r in found) == Counter(map(str, wanted))
    assert all(r.n_a == sum(len(g.a) for g in r.groups) for r in found)

    summaries = token_alignment.summarize_alignment(documents).cache()
    rate = token_alignment.rate_links(token_alignment.link_counts(summaries))
    rated = summaries.select("digest", rate("links").alias("r")).select("digest", "r.*").collect()
    links = [[(a[-1], b[-1]) for a, b in groups] for groups in wanted]
    counts = Counter(link for each in links for link in each)
    best = defaultdict(int)
    for (_, b), count in counts.items():
        best[b] = max(best[b], count)
    written = [";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups) for groups in wanted]
    assert Counter(map(tuple, rated)) == Counter(
        (text and hashlib.sha256(text.encode()).hexdigest(), len(each), sum(counts[x] == best[x[1]] for x in each),
         sum(counts[x] for x in each)) for text, each in zip(written, links))
    assert token_alignment.align_tokens(documents.limit(0)).count() == 0


@pytest.fixture(scope="module")
def model():
    return page_text.fit_model(labelled_pages.labelled_pages())


def test_blocks_of_unseen_pages_are_told_apart(model):
    right = total = 0
    for page in labelled_pages.labelled_pages(200, seed=99):
        blocks = page_text.read_blocks(page)
        decided = model.decide([hints for _, hints, _ in blocks])
        right += sum(found == label for found, (_, _, label) in zip(decided, blocks))
        total += len(blocks)
    assert right >= 0.97 * total


# Pages written by hand in the style of common sites, with their main text.
PAGES = {
    """<!doctype html><html><head><title>T</title><style>p>b{}</style></head><body class="single"><header id="masthead">
    <p><a href="/">My Blog</a></p><nav><ul><li><a href=#>Home</a><li><a>About</a></ul></nav></header><main><article>
    <h1>How to bake&nbsp;bread</h1><p>Bread is <b>easy</b>. You need flour &amp; water,<br>and some time.<p>Mix it.
    <script>if (a<b) document.write("<p>no</p>")</script><!-- <p>no</p> --><p hidden>no</p></article>
    <section id="comments"><h2>Comments</h2><div class="comment"><p>I tried this recipe last weekend, it was great, thank
    you very much for sharing it with all of us.</p></div></section></main><aside class="widget"><h3>Recent</h3><ul>
    <li><a>Post a</a></ul></aside><footer>&copy; 2020 My Blog</footer></body></html>""":
        "How to bake bread\nBread is easy. You need flour & water, and some time.\nMix it.",
    """<body><div class="cookie-consent">We use cookies to improve your visit. <button>OK</button></div><div class="navbar">
    <a>Home</a> <a>Docs</a></div><div class="content"><h1>Release notes</h1><p>This release fixes two bugs &amp; adds one.</p>
    </div><div class="footer">Contact us at the office.</div>""":
        "Release notes\nThis release fixes two bugs & adds one.",
    "A page without any tags, but with a whole sentence.": "A page without any tags, but with a whole sentence.",
    "": "", None: "",
}


def test_main_text_of_pages(spark, model):
    rows = [(k, page, "t") for k, page in enumerate(PAGES)] * 2
    found = page_text.extract_texts(spark.createDataFrame(rows, "page_id int, html string, text string"), model=model)
    assert found.columns == ["page_id", "text"]
    assert sorted(map(tuple, found.collect())) == sorted([*enumerate(PAGES.values())] * 2)


def test_broken_pages_end(model):
    for page in ("<" * 50_000, "<!--" * 50_000, "<a href='" * 50_000, "<div>" * 50_000 + "x", "<script>" * 50_000):
        page_text.main_text(page, model)


def tree(nodes):
    """Root and siblings of each leaf, level by level."""
    places, proofs = list(range(len(nodes))), [""] * len(nodes)
    while len(nodes) > 1:
        for leaf, place in enumerate(places):
            run = nodes[place // 3 * 3:place // 3 * 3 + 3]
            proofs[leaf] += "".join(run[:place % 3] + run[place % 3 + 1:])
        places = [place // 3 for place in places]
        nodes = [hashlib.sha256("".join(nodes[k:k + 3]).encode()).hexdigest() for k in range(0, len(nodes), 3)]
    return nodes[0], proofs


@pytest.mark.parametrize("rows", [0, 1, 4, 900])
def test_manifest_matches_a_plain_tree(spark, documents, rows):
    df = documents if rows == 4 else spark.range(rows).select(
        F.col("id").alias("doc_id"), F.lit("é").alias("text"),
        F.when(F.col("id") % 5 > 0, F.concat(F.lit("s"), (F.col("id") % 5 / 4).cast("int"))).alias("source"))
    leaf = merkle_manifest.digest_of([F.col("doc_id"), F.col("text")])
    found = merkle_manifest.prove_rows(df.withColumn("leaf", leaf), "leaf", "source", "doc_id").withColumns({
        "text_of": merkle_manifest.proof_text(F.col("proof")),
        "folded": merkle_manifest.fold_proof(F.col("leaf"), F.col("proof"))}).collect()

    def value(part):
        return "-" if part is None else f"{len(str(part).encode())}:{part}"

    groups = defaultdict(list)
    for r in df.collect():
        groups[r.source].append((r.doc_id is not None, r.doc_id or 0, hashlib.sha256(
            (value(r.doc_id) + value(r.text)).encode()).hexdigest()))
    names = sorted(groups, key=lambda name: (name is not None, name))
    trees = [tree([leaf for _, _, leaf in sorted(groups[name])]) for name in names]
    root, above = tree([subroot for subroot, _ in trees]) if trees else (None, [])
    wanted = Counter((leaf, subroot, root, proof + top) for name, (subroot, proofs), top in zip(names, trees, above)
                     for (_, _, leaf), proof in zip(sorted(groups[name]), proofs))
    assert Counter((r.leaf, r.subroot, r.root, r.text_of) for r in found) == wanted
    assert all(r.folded == r.root for r in found)
