"""Count byte-level BPE tokens with finite-state transducers compiled from a tokenizer file.

Two deterministic machines do the work of the tokenizer:

* The *splitter* reads character classes and marks where a piece (a word with the
  space before it, a number, punctuation, white space, an English ending) begins.
  It has few states, so each run of characters is a map from states to states, and
  all maps that can occur form a small table of products. A text is cut into
  chunks, the maps of all chunks are computed side by side, and a parallel prefix
  scan composes them into the state at the start of each chunk.
* The *counter* reads the bytes of a piece. Each of its transitions carries the
  number of tokens by which the count of the piece changes. States and transitions
  are compiled when first needed and kept by the Python worker.

Pieces repeat, so each distinct piece of a batch is counted once.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.llm.words import text_slices, worker_cache
from rentlake.sources.tables import table_path

# States of the splitter: between pieces; in letters, numbers, others; after a space that
# joins the next character; in white space; with one or two characters of an ending left.
FREE, LETTERS, NUMBERS, OTHERS, JOINING, SPACES, ONE_LEFT, TWO_LEFT = range(8)
# Classes of characters. An apostrophe may open an ending of one or two letters; white
# space is followed by more of it (or the end), or is the last before another character.
LETTER, NUMBER, OTHER, ENDING_1, ENDING_2, SPACE, LAST_SPACE, LAST_WHITE = range(8)
FIRST_OF_TEXT = 8  # added to the class of a text's first character
CHUNK = 1024
#: Transitions and pieces a Python worker remembers.
REMEMBERED = 1_000_000


def split_step(state: int, char: int) -> tuple[int, bool]:
    """The splitter's next state, and whether a piece begins at the character."""
    if char >= FIRST_OF_TEXT:
        return split_step(FREE, char - FIRST_OF_TEXT)
    if state in (ONE_LEFT, TWO_LEFT):
        return (FREE if state == ONE_LEFT else ONE_LEFT), False
    if char == SPACE:
        return SPACES, state != SPACES
    if char in (LAST_SPACE, LAST_WHITE):
        return (JOINING if char == LAST_SPACE else FREE), True
    if char in (ENDING_1, ENDING_2) and state not in (OTHERS, JOINING):
        return (ONE_LEFT if char == ENDING_1 else TWO_LEFT), True
    run = {LETTER: LETTERS, NUMBER: NUMBERS}.get(char, OTHERS)
    return run, state not in (run, JOINING)


class Splitter:
    """The splitter's tables: next states, beginnings, and products of its maps."""

    def __init__(self):
        steps = [[split_step(state, char) for state in range(8)] for char in range(2 * FIRST_OF_TEXT)]
        self.begins = np.array([[b for _, b in row] for row in steps])
        maps = [tuple(range(8))]  # the first leaves every state as it is
        self.map_of_char = np.zeros(len(steps), np.int32)
        for char, row in enumerate(steps):
            step = tuple(s for s, _ in row)
            if step not in maps:
                maps.append(step)
            self.map_of_char[char] = maps.index(step)
        known, products, i = {m: n for n, m in enumerate(maps)}, {}, 0
        while i < len(maps):  # until products bring no new maps
            for j in range(i + 1):
                for a, b in ((i, j), (j, i)):
                    product = tuple(maps[b][s] for s in maps[a])
                    if product not in known:
                        known[product] = len(maps)
                        maps.append(product)
                    products[a, b] = known[product]
            i += 1
        self.then = np.array([[products[a, b] for b in range(len(maps))] for a in range(len(maps))], np.int32)
        self.applied = np.array(maps, np.int32)

    def piece_starts(self, chars: np.ndarray) -> np.ndarray:
        """Whether a piece begins at each of some characters, given by class."""
        count = -(-len(chars) // CHUNK)
        maps = np.zeros(count * CHUNK, np.int32)
        maps[: len(chars)] = self.map_of_char[chars]
        columns = np.ascontiguousarray(maps.reshape(count, CHUNK).T)
        whole = columns[0]
        for column in columns[1:]:
            whole = self.then[whole, column]
        step = 1
        while step < count:  # prefix scan: each map becomes the product of all up to it
            whole = np.concatenate((whole[:step], self.then[whole[:-step], whole[step:]]))
            step *= 2
        state = np.concatenate(([FREE], self.applied[whole[:-1], FREE]))
        states = np.empty_like(columns)
        for i, column in enumerate(columns):
            states[i] = state
            state = self.applied[column, state]
        return self.begins[chars, states.T.ravel()[: len(chars)]]


def character_classes() -> np.ndarray:
    """LETTER, NUMBER, SPACE or OTHER for each code point, as the tokenizer library sees them."""
    from tokenizers import Regex, pre_tokenizers

    classes = np.full(0x110000, OTHER, np.uint8)
    splits = [(pre_tokenizers.Split(Regex(pattern), "removed", invert=True), name)
              for pattern, name in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\s+", SPACE))]
    for first in range(0, 0x110000, 1 << 11):
        if not 0xD800 <= first < 0xE000:  # surrogates aren't characters
            block = "".join(map(chr, range(first, first + (1 << 11))))
            for split, name in splits:
                for _, (a, b) in split.pre_tokenize_str(block):
                    classes[first + a : first + b] = name
    return classes


class Counter:
    """Transducer from the bytes of a piece to its number of BPE tokens.

    A token of the encoding ends where a token fits onto an encoding of what is
    before it; of all tokens that end at a byte exactly one does (any two
    neighbours in an encoding encode to themselves). So a state holds, for each
    place where a token may have begun: the node of the token tree reached since,
    the token before the place, and the tokens counted since.
    """

    def __init__(self, model: dict):
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes written as themselves
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        in_bytes = lambda token: bytes(byte_of[c] for c in token)
        vocabulary = model["vocab"]
        self.merges, self.made_of = {}, {}
        for rank, pair in enumerate(model["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[vocabulary[a], vocabulary[b]] = (rank, vocabulary[a + b])
            self.made_of[vocabulary[a + b]] = (rank, vocabulary[a], vocabulary[b])
        self.spelled, self.child, self.token_at, nodes = {}, {}, {}, 1
        for token, number in vocabulary.items():
            if all(c in byte_of for c in token):
                self.spelled[number], node = in_bytes(token), 0
                for byte in self.spelled[number]:
                    key = node << 8 | byte
                    if key not in self.child:
                        self.child[key], nodes = nodes, nodes + 1
                    node = self.child[key]
                self.token_at[node] = number
        self.single = {s[0]: n for n, s in self.spelled.items() if len(s) == 1}
        self.whole: dict[int, bool] = {}
        self.edges: tuple[dict, dict] = {}, {}
        self.forget()

    def forget(self) -> None:
        self.states, self.number_of, self.steps, self.counts = [((0, None, 0),)], {((0, None, 0),): 0}, {}, {}

    def encode(self, piece: bytes) -> list[int]:
        """Merge the pair of lowest rank until none is left."""
        tokens = [self.single[b] for b in piece]
        while len(tokens) > 1:
            rank, merged, at = min((*self.merges.get(pair, (1 << 60, None)), i)
                                   if pair in self.merges else (1 << 60, -1, i)
                                   for i, pair in enumerate(zip(tokens, tokens[1:])))
            if rank == 1 << 60:
                break
            tokens[at : at + 2] = [merged]
        return tokens

    def follows(self, before: int | None, token: int) -> bool:
        """Whether the two tokens, or the first token of a piece, stay as they are in an encoding.

        They don't if, at any time, what then ends the one merges with what then
        begins the other before either merges with its own neighbour. Of equal
        pairs the left one merges first.
        """
        if before is None:
            if token not in self.whole:
                self.whole[token] = self.encode(self.spelled[token]) == [token]
            return self.whole[token]
        for left, left_until in self.edge(before, 1):
            for right, right_until in self.edge(token, 0):
                merge = self.merges.get((left, right))
                if merge and merge[0] < left_until and merge[0] <= right_until:
                    return False
        return True

    def edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens at one end of a token while it is merged, each with the rank that ends it."""
        edges = self.edges[side]
        if token not in edges:
            found, part, until = [], token, 1 << 60
            while part is not None:
                found.append((part, until))
                until, *pair = self.made_of.get(part, (0, None, None))
                part = pair[side]
            edges[token] = found
        return edges[token]

    def compile_step(self, state: int, byte: int) -> tuple[int, int]:
        """The next state and by how many tokens the count changes."""
        reached, change, last = [], None, None
        for node, before, since in self.states[state]:
            node = self.child.get(node << 8 | byte)
            if node is not None:
                reached.append((node, before, since))
                token = self.token_at.get(node)
                if change is None and token is not None and self.follows(before, token):
                    change, last = 1 - since, token
        following = (*((node, before, since + change) for node, before, since in reached), (0, last, 0))
        number = self.number_of.setdefault(following, len(self.states))
        if number == len(self.states):
            self.states.append(following)
        self.steps[state << 8 | byte] = number, change
        return number, change

    def count(self, piece: bytes) -> int:
        state = total = 0
        steps = self.steps
        for byte in piece:
            step = steps.get(state << 8 | byte) or self.compile_step(state, byte)
            state = step[0]
            total += step[1]
        return total

    def count_all(self, pieces: list[bytes]) -> np.ndarray:
        if len(self.steps) + len(self.counts) > REMEMBERED:
            self.forget()
        counts = self.counts
        for piece in pieces:
            if piece not in counts:
                counts[piece] = self.count(piece)
        return np.array([counts[p] for p in pieces], np.int64)


class TokenCounter:
    """Numbers of tokens of texts, as the library encodes them without added special tokens."""

    def __init__(self, tokenizer_json: str):
        tokenizer = json.loads(tokenizer_json)
        split = tokenizer["pre_tokenizer"]
        if (tokenizer["normalizer"] or split["type"] != "ByteLevel" or split["add_prefix_space"]
                or not split.get("use_regex", True)):
            raise ValueError("only byte-level BPE without normalizer and leading space can be compiled")
        self.special = sorted((t["content"] for t in tokenizer["added_tokens"]), key=len, reverse=True)
        self.counter, self.splitter, self.classes = Counter(tokenizer["model"]), Splitter(), character_classes()

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text; null counts as empty. A special token's text is one token."""
        texts = pc.fill_null(texts, "")
        has_special = [i for t in self.special for i in np.flatnonzero(
            pc.match_substring(texts, t).to_numpy(zero_copy_only=False))]
        if not has_special:
            return self.plain_counts(texts)
        parts, special = [], re.compile("|".join(map(re.escape, self.special)))
        rows = [special.split(t) for t in texts.to_pylist()]
        lengths = np.array([len(r) for r in rows])
        for row in rows:
            parts += row
        before = np.concatenate(([0], np.cumsum(self.plain_counts(pa.array(parts, pa.string())))))
        ends = np.cumsum(lengths)
        return before[ends] - before[ends - lengths] + lengths - 1

    def plain_counts(self, texts: pa.Array) -> np.ndarray:
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(texts)], texts), "")[0].as_py()
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        ends = np.cumsum(pc.utf8_length(texts).to_numpy(), dtype=np.int64)
        starts = np.concatenate(([0], ends))[:-1]
        if not len(points):
            return np.zeros(len(texts), np.int64)
        chars = self.character_symbols(points, starts[starts < ends], ends[starts < ends])
        begins = np.flatnonzero(self.splitter.piece_starts(chars))
        widths = 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF).astype(np.int64)
        places = np.concatenate(([0], np.cumsum(widths)))
        offsets = np.concatenate((places[begins], places[-1:])).astype(np.int32)
        pieces = pa.Array.from_buffers(pa.binary(), len(begins), [None, pa.py_buffer(offsets), pa.py_buffer(joined.encode())])
        pieces = pieces.dictionary_encode()
        tokens = self.counter.count_all(pieces.dictionary.to_pylist())[pieces.indices.to_numpy()]
        before = np.concatenate(([0], np.cumsum(tokens)))
        return before[np.searchsorted(begins, ends)] - before[np.searchsorted(begins, starts)]

    def character_symbols(self, points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        chars = self.classes[points]
        following = np.append(points[1:], 0).astype(np.int64)
        after = np.append(points[2:], [0, 0])[: len(points)].astype(np.int64)
        following[ends - 1] = after[ends - 1] = 0
        after[np.maximum(ends - 2, starts)] = 0
        last = (chars == SPACE) & (np.append(chars[1:], SPACE) != SPACE)
        last[ends - 1] = False
        symbols = np.where(last, np.where(points == ord(" "), LAST_SPACE, LAST_WHITE), chars)
        quote = np.flatnonzero(points == ord("'"))
        one = np.isin(following[quote], [ord(c) for c in "stmd"])
        two = np.isin(following[quote] << 32 | after[quote], [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")])
        symbols[quote[one]], symbols[quote[two]] = ENDING_1, ENDING_2
        symbols[starts] += FIRST_OF_TEXT
        return symbols


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = 1024) -> DataFrame:
    """For each row of ``docs(doc_id, text)``: doc_id, n_bytes, n_tokens, over_limit.

    Counts are exact for every length of text. A null text counts as empty and has
    no tokens; repeated rows get equal counts; other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = worker_cache("token counter")
        if cache.get("of") != hash(tokenizer.value):
            cache.update({"of": hash(tokenizer.value), "counter": TokenCounter(tokenizer.value)})
        for batch in text_slices(batches):
            text = batch.column("text")
            counts = cache["counter"].counts(text)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pc.fill_null(pc.binary_length(text), 0).cast(pa.int64()), pa.array(counts),
                 pa.array(counts > limit)], names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def token_counts_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each of ``documents`` with the byte-level tokenizer in TOKENIZER_DIR."""
    return token_counts(spark.read.parquet(table_path(folder, "documents")),
                        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
