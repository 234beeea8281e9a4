"""Token alignment against plain Python over small made-up texts."""

import os
from collections import Counter
from hashlib import sha256

from termlens.llm import token_alignment

TEXTS = ["Plain words, and more plain words.", "  two  blanks\n\n\tand tabs ", "日本語 é ünd 😀 unhappily", "it's <s> 3.14 <|endoftext|> <0x41>", None, "",
         "a ▁ mark that is read back as a blank", " ", "Plain words, and more plain words.", "tokenizers' disagreement " * 50, "x" * 3000]


def tokens_of(text, byte_model, piece_model):
    """Ids with the bytes of each token, by the libraries themselves."""
    shown = {**{b: chr(b) for b in (*range(33, 127), *range(161, 173), *range(174, 256))}}
    shown |= {b: chr(256 + k) for k, b in enumerate(b for b in range(256) if b not in shown)}
    back = {c: b for b, c in shown.items()}
    a = [(k, bytes(back[c] for c in byte_model.id_to_token(k))) for k in byte_model.encode(" " + text, add_special_tokens=False).ids]
    b = [(k, bytes([int(piece_model.id_to_piece(k)[3:5], 16)]) if piece_model.is_byte(k)
          else piece_model.id_to_piece(k).replace("▁", " ").encode()) for k in piece_model.encode(text)]
    return a, b


def spans(tokens):
    at, out = 0, []
    for k, text in tokens:
        out.append((k, at, at + len(text)))
        at += len(text)
    return out


def expected(texts):
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    byte_model = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    byte_model.encode_special_tokens = True
    piece_model = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    rows = []
    for text in texts:
        a, b = tokens_of(text, byte_model, piece_model) if text else ([], [])
        if {b"".join(x for _, x in tokens) for tokens in (a, b)} != {(" " + (text or "")).encode()}:
            rows.append(([], [], [], []))
            continue
        a, b = spans(a), spans(b)
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        groups, start = [], 0
        for end in sorted({e for *_, e in a} & {e for *_, e in b}):
            groups.append("|".join(",".join(str(k) for k, s, _ in x if start <= s < end) for x in (a, b)))
            start = end
        rows.append((a, b, groups, links))
    counts = Counter(link for *_, links in rows for link in links)
    best = {}
    for (_, j), n in counts.items():
        best[j] = max(best.get(j, 0), n)
    return [(len(a), len(b), len(groups), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
             sha256(";".join(groups).encode()).hexdigest() if a else "") for a, b, groups, links in rows]


def test_alignment_equals_plain_python(spark, monkeypatch):
    ids = [*range(9), None, 3]
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in zip(ids, TEXTS, strict=True)], "doc_id long, text string, pair string, at int")
    want = Counter((k, *x) for k, x in zip(ids, expected(TEXTS), strict=True))
    for known in (1_000_000, 20, 0):  # with fewer known pairs, the others' counts are joined
        got = token_alignment.align_tokenizers(docs.repartition(3), known_pairs=known)
        assert Counter(map(tuple, got.collect())) == want
    assert token_alignment.align_tokenizers(docs.where("false")).collect() == []


def test_long_texts_and_full_memory_change_nothing(monkeypatch):
    aligner = token_alignment.Aligner(os.environ["TOKENIZER_DIR"])
    first = [aligner.align(t) for t in TEXTS]
    monkeypatch.setattr(token_alignment, "LONG", 10)
    monkeypatch.setattr(token_alignment, "WINDOWS", 3)
    for old, text in zip(first, TEXTS, strict=True):
        new = aligner.align(text)
        assert new.shown == old.shown and new.links.tolist() == old.links.tolist()
