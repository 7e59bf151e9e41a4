"""Regular expressions for CSV text.

A quote is special only at the start of a cell, and a line ends with LF or CRLF. Possessive
quantifiers keep matching linear and avoid stack overflows, regardless of cell length.
"""

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_PLAIN_TEXT = r"(?:[^,\r\n]++|\r(?!\n))*+"

CELL = rf'(?:"{_QUOTED_TEXT}"?)?+{_PLAIN_TEXT}'
LINE = rf"({CELL}(?:,{CELL})*+)(?:\r?\n|\z)"

# Captures the text inside a cell's quotes and any trailing text.
QUOTED_CELL = rf'(?s)\A"({_QUOTED_TEXT})"?(.*)'

# Matches a line that ends inside a quoted cell, which continues on the next line.
UNFINISHED_LINE = rf'\A(?:{CELL},)*+"{_QUOTED_TEXT}\z'
