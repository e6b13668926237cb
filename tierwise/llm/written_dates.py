"""Parse a date from text, and format another date in the same style."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

# Month names in four languages. The English names are followed by their abbreviations.
ENGLISH_MONTHS = (
    "January February March April May June July August September October November December "
    "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec"
).split()
GERMAN_MONTHS = (
    "Januar Februar März April Mai Juni Juli August September Oktober November Dezember"
).split()
FRENCH_MONTHS = (
    "janvier février mars avril mai juin juillet août septembre octobre novembre décembre"
).split()
SPANISH_MONTHS = (
    "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre"
).split()

# Matches any word except the Spanish field separator "de".
_FIELD_PATTERN = re.compile(r"\b(?!de\b)\w+")


@dataclass(frozen=True)
class DateFormat:
    """A date format, with the ``order`` of year, month and day given as initials, e.g. ``"dmy"``.

    ``months`` lists the accepted month names. Days of the month before ``first_day`` are rejected
    and left to another format that matches the same pattern.
    """

    order: str
    months: Sequence[str] = ()
    first_day: int = 1

    def read(self, text: str) -> date | None:
        """Parse ``text``, returning ``None`` for an invalid date or an incorrect ordinal suffix."""
        fields = dict(zip(self.order, _FIELD_PATTERN.findall(text)))
        month = fields["m"]
        try:
            month_number = (
                self.months.index(month) % 12 + 1 if self.months else int(month)
            )
            parsed = date(
                int(fields["y"]), month_number, int(re.sub(r"\D", "", fields["d"]))
            )
        except ValueError:
            return None
        return parsed if self.write_like(text, parsed) == text else None

    def write_like(self, template: str, value: date) -> str | None:
        """Format ``value`` like ``template``, or return ``None`` if a field width would change."""
        old = _FIELD_PATTERN.findall(template)
        new = [self._field(value, code, field) for code, field in zip(self.order, old)]
        if value.day < self.first_day or [*map(len, new)] != [*map(len, old)]:
            return None
        replacements = iter(new)
        return _FIELD_PATTERN.sub(lambda _: next(replacements), template)

    def _field(self, value: date, code: str, template: str) -> str:
        """Format one field like ``template``, or return an empty string if that is not possible."""
        number = {"y": value.year, "m": value.month, "d": value.day}[code]
        if template.isdigit():
            return str(number).zfill(len(template))
        if code == "m":
            return {len(name): name for name in self.months[number - 1 :: 12]}.get(
                len(template), ""
            )
        if template == "1er":
            return template if number == 1 else ""
        suffix = (
            "th"
            if 11 <= number <= 13
            else {1: "st", 2: "nd", 3: "rd"}.get(number % 10, "th")
        )
        return f"{number}{suffix}".zfill(len(template))
