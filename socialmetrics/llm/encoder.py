"""Token ids of texts, by a cache of encoded pieces that all jobs of a worker share.

For byte-level tokenizers that drop white space, tokens never reach over a blank.
A text is split into pieces there, each distinct piece is encoded once, and the ids
of a text are those of its pieces in order.
"""

from __future__ import annotations

import re
from array import array

from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from socialmetrics.llm.shared import add_columns

#: Memory that encoded pieces may take in a worker before it starts anew.
CACHE_BYTES = 96 << 20
#: What an entry takes beside the letters of the piece and its ids.
ENTRY_BYTES = 200
#: Texts encoded at a time; a few long ones can hold as much as thousands of others.
TEXTS = 512
#: Words of a piece, for letters whose class doesn't depend on the Unicode version.
#: Pieces with others go to the library.
WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\w]|_)+")
PLAIN = re.compile(r"[!-~À-ÖØ-öø-ž]*")
#: End of the letters that have the same class and small letter in all versions
#: of Unicode and no decomposed form in a normalised text.
PLAIN_END = "İ"
#: Splits a full stop or comma from the word before it; they are tokens apart.
STOP = re.compile(r"[.,](?<=[A-Za-z].)(?=[ \n])")


def pieces(text: str, specials: list[str]) -> list[str]:
    """The parts of a text between blanks, A-Z in lower case. Tokens never
    reach over them; concatenating their tokens gives those of the text. Parts
    that hold a special string in lower case only keep their spelling, as
    special strings count only as they are written."""
    encoded = text if text.isascii() else text.encode("utf-8", "replace")
    lowered = encoded.lower() if isinstance(encoded, str) else encoded.lower().decode("utf-8")
    parts = _split(lowered)
    if not any(special in lowered for special in specials):
        return parts
    written = _split(encoded if isinstance(encoded, str) else encoded.decode("utf-8"))
    return [own if any(special in part for special in specials) else part for part, own in zip(parts, written, strict=True)]


def _split(text: str) -> list[str]:
    return STOP.sub(r" \g<0>", text).replace("\n", " ").split(" ")


def byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary: printable bytes
    stand for themselves, the others for the letters from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(byte if byte in shown else next(spare)) for byte in range(256)]


class PieceEncoder(dict):
    """Token ids of pieces of text, as bytes of little-endian 32-bit integers."""

    def __init__(self, path: str, cache_bytes: int = CACHE_BYTES):
        super().__init__()
        self.library = Tokenizer.from_file(path)
        self.letters = dict(enumerate(byte_letters()))
        self.specials = [token.content for token in self.library.get_added_tokens_decoder().values()]
        self.cache_bytes, self.held = cache_bytes, 0
        together, apart = (self.library.encode(text, add_special_tokens=False).ids for text in ("a \n b", "a b"))
        if together != apart:
            raise ValueError(f"{path}: the tokenizer doesn't drop white space")

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The token ids of each text; a NULL text has none."""
        parts = [pieces(text, self.specials) if text else [] for text in texts]
        found = [list(map(self.get, of_text)) for of_text in parts]
        new = {part for of_text, ids in zip(parts, found) if None in ids for part, one in zip(of_text, ids) if one is None}
        if self.held > self.cache_bytes:
            self.clear()
            self.held = 0
        self.add(list(new))
        return [
            b"".join([self[part] if one is None else one for part, one in zip(of_text, ids)] if None in ids else ids)
            for of_text, ids in zip(parts, found)
        ]

    def add(self, new: list[str]) -> None:
        others = []
        for part in new:
            if part.isalpha() and max(part) < PLAIN_END:
                self[part] = self.word(part.lower())
            elif PLAIN.fullmatch(part) and not any(special in part for special in self.specials):
                self[part] = b"".join([self.get(word) or self.word(word) for word in WORDS.findall(part.lower())])
            else:
                others.append(part)
        encoded = self.library.encode_batch_fast(others, add_special_tokens=False)
        self.update((part, array("I", one.ids).tobytes()) for part, one in zip(others, encoded, strict=True))
        self.held += sum(len(part) + len(self[part]) + ENTRY_BYTES for part in new)

    def word(self, word: str) -> bytes:
        """A word of plain letters or marks goes straight to the library's merges."""
        letters = word.encode("utf-8").decode("latin-1").translate(self.letters)
        return array("I", [token.id for token in self.library.model.tokenize(letters)]).tobytes()


_encoders: dict[str, PieceEncoder] = {}


def piece_encoder(path: str) -> PieceEncoder:
    """The encoder of a tokenizer file; a Python worker keeps it over tasks and jobs."""
    if path not in _encoders:
        _encoders[path] = PieceEncoder(path)
    return _encoders[path]


def with_token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``docs`` with ``n_tokens`` in place of ``text``: the ids that the library gives
    without added special tokens; a NULL text has none."""

    def make():
        encoder = piece_encoder(tokenizer_path)

        def count(texts):
            parts = (encoder.encode(texts[at : at + TEXTS]) for at in range(0, len(texts), TEXTS))
            return ([len(ids) // 4 for part in parts for ids in part],)

        return count

    return add_columns(docs, make, "n_tokens bigint", ["text"], drops=("text",))
