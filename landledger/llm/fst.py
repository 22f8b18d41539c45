"""SentencePiece encoding as the shortest path through a weighted finite-state transducer.

The model file is compiled into arcs: the normaliser's rewriting of spaces,
one arc per piece, and byte arcs for characters that no piece spells. A text
is composed with them into a lattice, and the lightest path in the tropical
semiring (weights add along a path, the least path wins) gives the ids.

Unigram models put their log-probabilities on the arcs. BPE models have no
such weights; there a path is allowed when merging the letters of any two
neighbouring pieces gives back just these two. Exactly one path is allowed,
and it is the BPE encoding. Forbidden neighbours weigh infinity. Whether two
pieces may stand side by side follows from the parts at their edges: none of
these may merge across the border before it merges within its own piece.
"""

from __future__ import annotations

import functools
import math
import re
from array import array

import regex
from sentencepiece import sentencepiece_model_pb2

SPACE = "▁"
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
UNIGRAM, BPE = 1, 2
# Segments (of up to KNOWN_CHARS) and pairs of pieces that a worker remembers before it starts over.
KNOWN_SEGMENTS, KNOWN_CHARS, KNOWN_PAIRS = 500_000, 32, 250_000
# SentencePiece scores a character without a piece this much below the least likely piece.
UNKNOWN_PENALTY = 10.0


class PieceTransducer:
    """A SentencePiece model (BPE or unigram, identity normalisation) compiled for encoding and decoding."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        rules, trainer = proto.normalizer_spec, proto.trainer_spec
        kinds = {p.type for p in proto.pieces}
        if rules.precompiled_charsmap or trainer.treat_whitespace_as_suffix or USER_DEFINED in kinds \
                or not rules.escape_whitespaces or trainer.model_type not in (UNIGRAM, BPE):
            raise ValueError("only BPE and unigram models with identity normalisation are supported")
        self.prefix, self.squeeze = rules.add_dummy_prefix, rules.remove_extra_whitespaces
        self.merges = trainer.model_type == BPE
        self.pieces = [p.piece for p in proto.pieces]
        self.kinds = [p.type for p in proto.pieces]
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == NORMAL}
        self.scores = [p.score for p in proto.pieces]
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == BYTE}
        self.unknown = next(i for i, p in enumerate(proto.pieces) if p.type == UNKNOWN)
        self.unknown_weight = UNKNOWN_PENALTY - min((self.scores[i] for i in self.ids.values()), default=0.0)
        # longest piece by its first two characters
        self.longest: dict[str, int] = {}
        for piece in self.ids:
            self.longest[piece[:2]] = max(len(piece), self.longest.get(piece[:2], 1))
        # the longest piece, or else the one character, at the beginning of each beginning of a piece
        self.starts: dict[str, str] = {}
        for piece in sorted(self.ids, key=len):
            for end in range(1, len(piece) + 1):
                start = piece[:end]
                if start not in self.starts:
                    self.starts[start] = piece if end == len(piece) else self.starts[start[:-1]] if end > 1 else start
        # where no piece runs on into a space, texts fall apart before spaces
        inner = any(SPACE in p.lstrip(SPACE) for p in self.ids)
        # and between letters and other characters, where no piece joins them; unknown neighbours could be one token
        joined = not self.bytes or any(regex.search(r"\p{L}\P{L}|\P{L}\p{L}", p.lstrip(SPACE)) for p in self.ids)
        self.segments = regex.compile(r"(?s).+" if inner else f"{SPACE}*[^{SPACE}]+|{SPACE}+" if joined
                                      else rf"{SPACE}*+(?:\p{{L}}++|[^{SPACE}\p{{L}}]++)|{SPACE}++")
        self.edges: dict[str, tuple[list, list] | None] = {}
        self.together: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}
        kept = {NORMAL: lambda p: p.replace(SPACE, " ").encode(), UNKNOWN: lambda p: " ⁇ ".encode(),
                CONTROL: lambda p: b"", BYTE: lambda p: bytes([int(p[3:5], 16)])}
        self.spelled = [kept.get(kind, kept[NORMAL])(piece) for piece, kind in zip(self.pieces, self.kinds, strict=True)]

    def normalise(self, text: str) -> str:
        if self.squeeze:
            text = re.sub(" +", " ", text.strip(" "))
        return (SPACE if self.prefix and text else "") + text.replace(" ", SPACE)

    def _merged(self, text: str) -> list[str]:
        """Letters joined in the order of the piece scores, leftmost first."""
        parts = list(text)
        while True:
            best = max(((self.scores[i], -k) for k in range(len(parts) - 1)
                        if (i := self.ids.get(parts[k] + parts[k + 1])) is not None), default=None)
            if best is None:
                return parts
            k = -best[1]
            parts[k:k + 2] = [parts[k] + parts[k + 1]]

    def _split(self, piece: str) -> tuple[str, str] | None:
        """The two parts whose merge completes ``piece``; None if its letters merge into something else."""
        parts = list(piece)
        while len(parts) > 2:
            best = max(((self.scores[i], -k) for k in range(len(parts) - 1)
                        if (i := self.ids.get(parts[k] + parts[k + 1])) is not None), default=None)
            if best is None:
                return None
            k = -best[1]
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return (parts[0], parts[1]) if len(parts) == 2 and piece in self.ids else None

    def _edges(self, piece: str) -> tuple[list, list] | None:
        """The parts at the left and at the right end of ``piece`` as it merges, each with the score of the merge that
        takes it in (none for the whole piece); None if the piece is never made."""
        if piece not in self.edges:
            found = [(piece, -math.inf)], [(piece, -math.inf)]
            if len(piece) > 1:
                parts, score = self._split(piece), self.scores[self.ids[piece]]
                sides = [self._edges(part) for part in parts] if parts else [None]
                if None in sides:
                    found = None
                else:
                    for own, side, part in zip(found, (sides[0][0], sides[1][1]), parts, strict=True):
                        own += [(part, score), *side[1:]]
            if len(piece) == 1 and piece not in self.ids:
                return found  # any character may come here, so these are not kept
            self.edges[piece] = found
        return self.edges[piece]

    def _allowed(self, left: str, right: str) -> bool:
        pair = (left, right)
        if pair not in self.together:
            if len(self.together) >= KNOWN_PAIRS:
                self.together.clear()
            self.together[pair] = self._side_by_side(left, right)
        return self.together[pair]

    def _side_by_side(self, left: str, right: str) -> bool:
        theirs = self._edges(right)
        ours = self._edges(left) if left else ([], [])
        if ours is None or theirs is None:
            return False
        for own, taken in ours[1]:
            for other, other_taken in theirs[0]:
                i = self.ids.get(own + other)
                # of equal merges the leftmost comes first
                if i is not None and taken < self.scores[i] >= other_taken:
                    return False
        return True

    def _arcs(self, text: str, at: int):
        """(piece, weight) of each arc that leaves ``at``: all pieces spelled there, else one character."""
        found = False
        for end in range(min(len(text), at + self.longest.get(text[at:at + 2], 1)), at, -1):
            piece = text[at:end]
            i = self.ids.get(piece)
            if i is not None:
                found = found or end == at + 1
                yield piece, 0.0 if self.merges else -self.scores[i]
        if not found:
            yield text[at], 0.0 if self.merges else self.unknown_weight

    def _lightest(self, text: str) -> list[str]:
        """Viterbi search over the places of a text; for unigram models."""
        best: list[tuple[float, int]] = [(0.0, 0)] + [(math.inf, 0)] * len(text)
        for at in range(len(text)):
            for piece, weight in self._arcs(text, at):
                end = at + len(piece)
                best[end] = min(best[end], (best[at][0] + weight, at))
        path, at = [], len(text)
        while at:
            path.append(text[best[at][1]:at])
            at = best[at][1]
        return path[::-1]

    def _longest(self, text: str, at: int) -> str:
        """The longest piece spelled at ``at``, else one character; empty at the end."""
        starts, found, end, size = self.starts, text[at:at + 1], at + 2, len(text)
        while end <= size and (longer := starts.get(text[at:end])):
            found, end = longer, end + 1
        return found

    def _only_finite(self, text: str) -> list[str]:
        """The one path without forbidden neighbours, longest pieces tried first; for BPE models."""
        starts, together = self.starts, self.together
        path, dead, at, size = [""], set(), 0, len(text)
        piece = self._longest(text, 0)
        while at < size:
            last = path[-1]
            while piece:
                allowed = together.get((last, piece))
                if allowed is None:
                    allowed = self._allowed(last, piece)
                if allowed and not (dead and (at, piece) in dead):
                    break
                piece = starts.get(piece[:-1])
            if piece:
                path.append(piece)
                at += len(piece)
                piece = self._longest(text, at)
            else:  # no finite path leads on from the last piece
                at -= len(last)
                dead.add((at, path.pop()))
                piece = starts.get(last[:-1])
        return path[1:]

    def shortest_path(self, text: str) -> list[str]:
        """The pieces on the lightest path over a normalised text."""
        return self._only_finite(text) if self.merges else self._lightest(text)

    def _ids_of(self, segment: str) -> bytes:
        found: list[int] = []
        for piece in self.shortest_path(segment):
            if piece in self.ids:
                found.append(self.ids[piece])
            elif self.bytes:
                found += [self.bytes[b] for b in piece.encode("utf-8", "surrogatepass")]
            elif not found or found[-1] != self.unknown:  # neighbouring unknown characters are one token
                found.append(self.unknown)
        return array("i", found).tobytes()

    def encode(self, text: str) -> list[int]:
        """The ids of ``text``."""
        return array("i", self.encode_packed(text)).tolist()

    def encode_packed(self, text: str) -> bytes:
        """The ids of ``text`` in 4 bytes each."""
        segments, known = self.segments.findall(self.normalise(text)), self.known
        try:
            found = [*map(known.__getitem__, segments)]
        except KeyError:
            if len(known) >= KNOWN_SEGMENTS:
                known.clear()
            long = {}  # not remembered beyond this text
            for segment in segments:
                if segment not in known:
                    (known if len(segment) <= KNOWN_CHARS else long)[segment] = self._ids_of(segment)
            found = [known[s] if s in known else long[s] for s in segments] if long else [*map(known.__getitem__, segments)]
        return b"".join(found)

    def decode(self, ids) -> str:
        """The inverse transducer: text of a sequence of ids; control tokens are silent."""
        text = b"".join([self.spelled[i] for i in ids]).decode("utf-8", "replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


@functools.lru_cache(maxsize=2)
def transducer(model: bytes) -> PieceTransducer:
    """One compiled model per worker process, kept between tasks."""
    return PieceTransducer(model)
