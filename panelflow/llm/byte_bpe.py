"""BPE encoding that encodes text shared by documents once, and decoding.

A rolling hash over the last bytes cuts every text into chunks at places that depend on the content
alone, so equal passages give equal chunks wherever they stand.  Encodings of two neighbours need
not add up to the encoding of the whole: a token may cross the cut.  So each join is repaired by
encoding the text around the cut anew, out to the nearest places on both sides where any encoding of
the text has a token border.  What lies between two joins, and the joins themselves, are each
encoded once per task and then looked up, which gives exactly the whole text's token ids.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelflow.llm.texts import BYTE_CODES, U, gather, slices, span_hashes

# A cut falls on one place in 2**CHUNK_BITS, so chunks hold some 250 bytes.  With WORD_BITS nearly every word is a
# piece of its own, which suits slow tokenizers.
CHUNK_BITS, WORD_BITS = 8, 1
ROLLING_BYTES = 4
CACHE_PIECES, CACHE_IDS = 1 << 20, 1 << 23
WORDS_PER_CALL = 64
PUNCTUATION = b"!\"#$%&'()*,.:;?"
# What a byte can be: 1 no white space, 2 start of a character that may be white space, 4 space or
# line break, 8 punctuation, 16 ASCII letter.
KINDS = np.zeros(256, np.uint8)
KINDS[33:] = 1
KINDS[127] = 0
KINDS[[0xC2, 0xE1, 0xE2, 0xE3]] |= 2
KINDS[[10, 32]] = 4
KINDS[list(PUNCTUATION)] |= 8
KINDS[[*range(65, 91), *range(97, 123)]] |= 16
# How byte-level BPE splits a text before merging.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def token_borders(data: np.ndarray) -> np.ndarray:
    """Places where every encoding begins a token.

    These are a single space or line break with a character on both sides that is no white space,
    and the first of ``PUNCTUATION`` after an ASCII letter.  White space outside ASCII starts with
    byte C2, E1, E2 or E3; next to such characters no space counts.
    """
    border = np.zeros(len(data), bool)
    if len(data) < 3:
        return border
    kind = KINDS[data]
    solid, wide = kind & 1 > 0, kind & 2 > 0
    after = solid[:-2].copy()
    after[1:] &= ~wide[:-3]
    after[2:] &= ~wide[:-4]
    border[1:-1] = (kind[1:-1] & 4 > 0) & after & solid[2:] & ~wide[2:]
    border[1:] |= (kind[1:] & 8 > 0) & (kind[:-1] & 16 > 0)
    return border


def chunk_pieces(data: np.ndarray, codes: np.ndarray, bounds: np.ndarray, cut_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the pieces that are encoded as one, and each text's bounds in them.

    These are the chunks without their ends, and the joins: what lies around a cut between the
    nearest places on both sides at which the tokens of any encoding agree.
    """
    border = token_borders(data)
    rolling = codes.copy()
    for k in range(1, ROLLING_BYTES):
        rolling[k:] += codes[:-k] << U(5 * k)
    cuts = np.flatnonzero(((rolling * U(0x9E3779B97F4A7C15)) >> U(64 - cut_bits)) == 0)
    places = np.flatnonzero(border)
    after = np.searchsorted(places, cuts, "left")
    around = np.concatenate([places[after[after < len(places)]], places[after[after > 0] - 1]])
    begins = np.zeros(len(data) + 1, bool)
    begins[around] = True
    begins[bounds] = True
    begins[len(data)] = False
    starts = np.flatnonzero(begins)
    return starts, np.searchsorted(starts, bounds)


class SharedEncoder:
    """Encodes slices of texts; pieces seen before are looked up by their hash."""

    def __init__(self, encode_pieces: Callable[[list[str]], list[list[int]]], top_id: int, cut_bits: int):
        self.encode_pieces, self.top_id, self.cut_bits = encode_pieces, top_id, cut_bits
        self.forget()

    def forget(self) -> None:
        self.seen: dict[int, int] = {}
        self.ids, self.starts, self.lengths = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and each text's bounds in them."""
        if len(self.seen) > CACHE_PIECES or len(self.ids) > CACHE_IDS:
            self.forget()
        codes = BYTE_CODES[data]
        starts, text_bounds = chunk_pieces(data, codes, bounds, self.cut_bits)
        ends = np.append(starts[1:], len(data))[: len(starts)]
        hashes, first, piece = np.unique(span_hashes(codes, starts, ends), return_index=True, return_inverse=True)
        known = np.fromiter((self.seen.get(h, -1) for h in hashes.tolist()), np.int64, len(hashes))
        new = np.flatnonzero(known < 0)
        if len(new):
            raw, at = data.tobytes(), first[new]
            found = self.encode_pieces([raw[a:b].decode("utf-8", "replace") for a, b in zip(starts[at].tolist(), ends[at].tolist())])
            known[new] = np.arange(len(self.seen), len(self.seen) + len(new))
            self.seen.update(zip(hashes[new].tolist(), known[new].tolist()))
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            flat = np.fromiter(itertools.chain.from_iterable(found), np.int32, int(lengths.sum()))
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
            self.lengths, self.ids = np.concatenate([self.lengths, lengths]), np.concatenate([self.ids, flat])
        used = known[piece]
        lengths = self.lengths[used]
        return gather(self.ids, self.starts[used], lengths), np.append(0, np.cumsum(lengths))[text_bounds]


def load_tokenizer(path: str):
    """The tokenizer of a file, without the truncation and padding it may ask for."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@functools.lru_cache(maxsize=2)
def shared_encoder(path: str) -> SharedEncoder:
    """One encoder per worker process and tokenizer file, for tokenizers whose words end in a marked token.

    Plain words are encoded many to a call and told apart by the tokens that end a word.
    """
    tokenizer = load_tokenizer(path)
    ends = np.zeros(tokenizer.get_vocab_size(), bool)
    ends[[k for x, k in tokenizer.get_vocab().items() if x.endswith("</w>")]] = True

    def encode(texts: list[str]) -> list[list[int]]:
        out = [[]] * len(texts)
        plain = [k for k, x in enumerate(texts) if x.isascii() and x.replace(" ", "").isalpha()]
        rest = sorted(set(range(len(texts))).difference(plain))
        for k, found in zip(rest, tokenizer.encode_batch_fast([texts[k] for k in rest], add_special_tokens=False)):
            out[k] = found.ids
        lines = [plain[k : k + WORDS_PER_CALL] for k in range(0, len(plain), WORDS_PER_CALL)]
        for line, found in zip(lines, tokenizer.encode_batch_fast([" ".join(texts[k] for k in line) for line in lines], add_special_tokens=False)):
            ids, first, word = found.ids, 0, 0
            closed = (np.flatnonzero(ends[ids]) + 1).tolist()
            for k in line:
                word += len(texts[k].split())
                out[k], first = ids[first : closed[word - 1]], closed[word - 1]
        return out

    return SharedEncoder(encode, len(ends) - 1, WORD_BITS)


def byte_alphabet() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the rest as characters from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(rest)}


@functools.lru_cache(maxsize=1)
def byte_level_encoder(path: str) -> tuple[SharedEncoder, list[bytes]]:
    """Encoder for a byte-level BPE file, and each id's bytes.

    Ids follow the order of the merges, so the byte strings ranked by id are the whole model, which
    a plain merge loop over them applies several times faster than the general tokenizer.
    """
    import tiktoken

    tokenizer, alphabet = load_tokenizer(path), byte_alphabet()
    added = {x.content: k for k, x in tokenizer.get_added_tokens_decoder().items()}
    ranks = {bytes(map(alphabet.__getitem__, x)): k for x, k in tokenizer.get_vocab(with_added_tokens=False).items() if x not in added}
    plain = tiktoken.Encoding("byte-level", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens=added)
    known = {k: x for x, k in ranks.items()} | {k: x.encode() for x, k in added.items()}
    tokens = [known.get(k, b"") for k in range(max(known) + 1)]
    special = tuple(added)

    def encode(texts: list[str]) -> list[list[int]]:
        return [plain.encode(x, allowed_special="all") if any(s in x for s in special) else plain.encode_ordinary(x) for x in texts]

    return SharedEncoder(encode, len(tokens) - 1, CHUNK_BITS), tokens


def laid_out(items: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All items' bytes in a row, with each item's start and length."""
    lengths = np.fromiter(map(len, items), np.int64, len(items))
    return np.frombuffer(b"".join(items), np.uint8), np.cumsum(lengths) - lengths, lengths


def encode_texts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                 digests: bool = False) -> DataFrame:
    """Token ids of every text as a byte-level BPE tokenizer gives them, and the text they decode to.

    Returns ``id_col``, ``n_tokens``, ``ids`` (array of int) and ``decoded``; with ``digests``, in
    place of the last two, the SHA-256 of the comma-joined ids and of the decoded text.  Null and
    empty texts have no tokens and decode to an empty text; repeated rows stay.  The tokenizer file
    must be readable at ``tokenizer_path`` on every executor.
    """
    rest = "ids_sha256 string, decoded_sha256 string" if digests else "ids array<int>, decoded string"
    source = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    schema = f"`{id_col}` {source.schema['id'].dataType.simpleString()}, n_tokens bigint, {rest}"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, tokens = byte_level_encoder(tokenizer_path)
        pieces, piece_starts, piece_lengths = laid_out(tokens)
        digits, digit_starts, digit_lengths = laid_out([b"%d," % k for k in range(len(tokens))])
        for batch in batches:
            for first, last, data, bounds in slices(batch.column("text")):
                ids, ends = encoder.encode(data, bounds)
                lengths = piece_lengths[ids]
                decoded = gather(pieces, piece_starts[ids], lengths).tobytes()
                texts = np.append(0, np.cumsum(lengths))[ends].tolist()
                texts = [decoded[a:b].decode("utf-8", "replace") for a, b in zip(texts, texts[1:])]
                if digests:
                    lengths = digit_lengths[ids]
                    listed = gather(digits, digit_starts[ids], lengths).tobytes()
                    at = np.append(0, np.cumsum(lengths))[ends].tolist()
                    columns = [pa.array([hashlib.sha256(listed[a : max(a, b - 1)]).hexdigest() for a, b in zip(at, at[1:])]),
                               pa.array([hashlib.sha256(x.encode()).hexdigest() for x in texts])]
                else:
                    columns = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids)), pa.array(texts, pa.string())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(first, last - first), pa.array(np.diff(ends), pa.int64()), *columns],
                    [id_col, "n_tokens", *(x.split()[0] for x in rest.split(", "))])

    return source.mapInArrow(encode, schema)
