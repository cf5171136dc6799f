"""Column expressions that serialise conversation turns to a single string and parse them back."""

import codecs
import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

ESCAPE_CHAR = "\\"

UTF32_BYTES = 4
# The decoder strips one leading byte-order mark. Prepending this one preserves a BOM that is part of the text.
UTF32_BOM = codecs.BOM_UTF32_BE


@dataclass(frozen=True)
class ChatTemplate:
    r"""Conversation format: `begin`, then for each turn `turn_start`, the role, `role_end`, the text and `turn_end`.

    Within a role or text, backslashes are doubled, and each marker or `reserved` string is escaped with a backslash
    after its first character: `</s>` becomes `<\/s>`. As a result, neither this parser nor a tokenizer can mistake user
    or model content for a marker, and every text round-trips exactly.

    The loss mask covers the texts of `learned_roles`, plus their `turn_end` marker if `learn_turn_end` is set.
    """

    begin: str = "<s>"
    turn_start: str = "<|role|>"
    role_end: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")
    learned_roles: tuple[str, ...] = ("assistant",)
    learn_turn_end: bool = False

    def __post_init__(self) -> None:
        markers = self.control_strings
        if len(set(markers)) < len(markers) or any(
            len(marker) < 2 or ESCAPE_CHAR in marker for marker in markers
        ):
            raise ValueError(
                f"control strings must differ, and have two characters or more but no {ESCAPE_CHAR}"
            )
        for left, right in product(markers, repeat=2):
            if (left != right and left in right) or any(
                right.startswith(left[offset:]) for offset in range(1, len(left))
            ):
                raise ValueError(
                    f"{left!r} can overlap {right!r}, so a text could complete a marker"
                )

    @property
    def control_strings(self) -> tuple[str, ...]:
        """The markers and reserved strings that must be escaped."""
        return self.begin, self.turn_start, self.role_end, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        """Escape backslashes and control strings in `text`."""
        for token in (ESCAPE_CHAR, *self.control_strings):
            text = F.replace(
                text, F.lit(token), F.lit(token[0] + ESCAPE_CHAR + token[1:])
            )
        return text

    def unescape(self, text: Column) -> Column:
        """Restore the original text from the output of `escape`."""
        return F.regexp_replace(text, f"(?s){re.escape(ESCAPE_CHAR)}(.)", "$1")

    def header(self, role: Column) -> Column:
        """Build the header that precedes a turn's text."""
        return F.concat(F.lit(self.turn_start), self.escape(role), F.lit(self.role_end))

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation into the original `role` and `text` of each turn."""

        def parse_turn(turn: Column) -> Column:
            header, text = (
                F.substring_index(turn, self.role_end, side) for side in (1, -1)
            )
            role = F.substring_index(header, self.turn_start, -1)
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted, rf"\Q{self.turn_end}\E"), ""), parse_turn
        )

    def read_learned(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the text covered by `loss_spans`, unescaped and concatenated without a separator.

        Taking a substring scans the string from the start for every span. Slicing a fixed-width encoding instead keeps
        the running time linear regardless of the number of turns.
        """

        def extract_span(encoded: Column, span: Column) -> Column:
            span_bytes = F.substring(
                encoded,
                UTF32_BYTES * span.start + 1,
                UTF32_BYTES * (span.stop - span.start),
            )
            return F.decode(F.concat(F.lit(UTF32_BOM), span_bytes), "UTF-32")

        def concat_spans(encoded: Column) -> Column:
            return F.array_join(
                F.transform(loss_spans, lambda span: extract_span(encoded, span)), ""
            )

        # Pass the text as a lambda argument so that it is encoded once rather than once per span.
        return self.unescape(
            F.transform(F.array(F.encode(formatted, "UTF-32")), concat_spans)[0]
        )
