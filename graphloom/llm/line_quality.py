"""Line-first cleaning of documents.

Lines are judged on their own: navigation menus, boilerplate phrases with little else beside them,
shouted or symbol-littered lines and stuttered words fail.  Only menus with one item a line are judged
together, as runs of very short lines without a full stop.  Failed lines are removed, and a
document that loses too large a part of its words is rejected as a whole.  A base
check on document length and repeated three-word windows comes before the verdict.

Words are runs of characters other than space and the ASCII controls tab to
carriage return.  A null text has no words, fails the base check and stays null.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_LOST_PERCENT = 30

_SPACES = b" \t\n\r\x0b\x0c"
_SYMBOLS = b"#*$%&|<>"
_SEPARATOR = {b"|", b"\xc2\xbb", b"\xe2\x80\xa2", b"\xc2\xb7", b"\xe2\x80\xba", b">", b"/"}
#: Where a line may fall into menu items.  A slash needs a space beside it, as it also joins words; ``l·l`` is spelling.
_ITEM_ENDS = re.compile(rb"\||\xc2\xbb|\xe2\x80\xa2|(?<!l)\xc2\xb7|\xc2\xb7(?!l)|\xe2\x80\xba|(?<![-=])>|(?<!\S)/|/(?!\S)")
#: These close quotations and tags when their counterpart stands in the line.
_CLOSING = ((b"\xc2\xbb", b"\xc2\xab"), (b"\xe2\x80\xba", b"\xe2\x80\xb9"), (b">", b"<"))
_MENU_ITEMS = 3
_ITEM_WORDS = 3
#: So many very short lines in a row are a menu.
_MENU_LINES = 4
_WORDY = re.compile(rb"[A-Za-z\x80-\xff]")
_SENTENCE_END = (b".", b"!", b"?", b":", b";", b",", b"\xe2\x80\xa6", b'"', b"\xe2\x80\x9d", b"\xc2\xbb")


def _phrases(*patterns: str) -> re.Pattern[bytes]:
    """Any of the lower-case phrases; an accented letter also stands for its capital and its plain form."""
    plain = str.maketrans({c: f"(?:{c}|{c.upper()}|{p})" for c, p in zip("áéíóúàèäöü", "aeiouaeaou")})
    return re.compile("|".join(patterns).translate(plain).encode())


#: Notices of page furniture in English, German, French and Spanish.
_NOTICES = _phrases(
    "all rights reserved|cookie (?:policy|settings)|accept (?:all )?cookies|privacy policy|terms of (?:use|service)",
    "enable javascript|subscribe to our|skip to (?:main )?content|back to top",
    "alle rechte vorbehalten|cookie-(?:richtlinie|einstellungen)|cookies (?:akzeptieren|zulassen)|datenschutz(?:erklärung|richtlinie|hinweis)",
    "nutzungsbedingungen|javascript (?:zu )?aktivieren|newsletter (?:abonnieren|anmelden)|zum (?:haupt)?inhalt springen",
    "nach oben springen|zurück nach oben|(?:auf|bei) facebook teilen",
    "tous droits réservés|politique de (?:confidentialité|cookies)|politique relative aux cookies|accepter (?:tous )?les cookies|paramètres des cookies",
    "conditions (?:générales )?d['’]utilisation|mentions légales|activer javascript|aller au contenu|retour en haut",
    "todos los derechos reservados|política de (?:privacidad|cookies)|aceptar (?:todas )?(?:las )?cookies|configuración de cookies",
    "(?:términos|condiciones) de (?:uso|servicio)|aviso legal|(?:activar|active|activa) javascript|(?:saltar|ir) al contenido|volver arriba",
)
#: Invitations to click in the same languages.  Sentences use these words too, so they must open the line.
_INVITATIONS = _phrases(
    "sign (?:in|up) (?:to|for|now)|log in to|share (?:on|this)|click here|read more",
    "jetzt (?:anmelden|registrieren)|hier klicken|klicken sie hier|weiterlesen|mehr lesen",
    "abonnez-vous|inscrivez-vous|partager sur|haut de page|cliquez ici|lire la suite|en savoir plus",
    "iniciar sesión|suscríbe(?:te|se) a|compartir en|ha(?:ga|z) clic aquí|leer más|seguir leyendo",
)
_BEFORE_INVITATION = re.compile(rb"(?:[^a-z\x80-\xff]|\xc2.|\xe2..)*(?:(?:please|bitte|veuillez|por favor),?\s+)?")
_WORDS_AFTER_INVITATION = 4
_BOILERPLATE_WORDS = 25
_LITTER = b"#*$%&<>|~^=_!?"
_LITTERED = re.compile(rb"[#*$%&<>|~^=_]{2,}$|!{2,}$|\?{2,}$")

_COLUMNS = [
    ("n_words", pa.int64()),
    ("word_chars", pa.int64()),
    ("n_symbols", pa.int64()),
    ("n_dup_lines", pa.int64()),
    ("n_repeat_words", pa.int64()),
    ("base_failed", pa.bool_()),
    ("kept", pa.bool_()),
    ("lost_words", pa.int64()),
    ("clean_text", pa.string()),
]
_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, lost_words long, clean_text string"
)


def _is_menu(line: bytes) -> bool:
    """Whether most of what separators leave of a line are items of up to three words."""
    for closing, opening in _CLOSING:
        if opening in line:
            line = line.replace(closing, b" ")
    items = [x for x in _ITEM_ENDS.split(line) if _WORDY.search(x)]
    return len(items) >= _MENU_ITEMS and 4 * sum(len(x.split()) <= _ITEM_WORDS for x in items) >= 3 * len(items)


def menu_lines(lines: list[bytes]) -> set[int]:
    """Places of the lines in menus with one item a line; empty lines may stand between them."""
    found: set[int] = set()
    run: list[int] = []
    for k, line in enumerate((*lines, b".")):
        short = line.strip() if len(line) < 200 else b"."
        if not short:
            continue
        if len(short.split()) <= _ITEM_WORDS and not short.endswith(_SENTENCE_END) and _WORDY.search(short):
            run.append(k)
            continue
        if len(run) >= _MENU_LINES:
            found.update(run)
        run = []
    return found


def _is_furniture(line: bytes) -> bool:
    """Whether a lower-case line is a notice or an invitation to click with little else in it."""
    said = sum(len(x.split()) for x in _NOTICES.findall(line))
    rest = len(_NOTICES.sub(b" ", line).split()) if said else len(line.split())
    if said and rest <= 2 * said + 1:
        return True
    invited = _INVITATIONS.match(line, _BEFORE_INVITATION.match(line).end())
    return invited is not None and rest - len(invited[0].split()) <= _WORDS_AFTER_INVITATION


def line_failure(line: bytes) -> str | None:
    """Why a line fails (``navigation``, ``boilerplate``, ``punctuation`` or ``stutter``), or None."""
    words = line.split()
    n = len(words)
    if not n:
        return None
    if n <= _BOILERPLATE_WORDS and _is_furniture(line.lower()):
        return "boilerplate"
    if any(map(line.__contains__, _SEPARATOR)) and _is_menu(line):
        return "navigation"
    if n < 4:
        return None
    separators = sum(map(words.count, _SEPARATOR))
    if separators >= 3 and 6 * separators >= n:
        return "navigation"
    litter = len(line) - len(line.translate(None, _LITTER))
    if 3 * litter >= 2 * n and 3 * sum(1 for w in words if _LITTERED.search(w)) >= n:
        return "punctuation"
    if n >= 8 and 2 * sum(map(bytes.__eq__, words, words[1:])) >= n:
        return "stutter"
    return None


def repeated_window_words(words: list[bytes]) -> int:
    """Words covered by a three-word window that occurs at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    covered = last = 0
    for i, w in enumerate(windows):
        if times[w] > 1:
            covered += i + 3 - max(i, last)
            last = i + 3
    return covered


def judge(text: str | None, max_lost_percent: int = MAX_LOST_PERCENT) -> tuple:
    """The output columns for one text."""
    if text is None:
        return 0, 0, 0, 0, 0, True, False, 0, None
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    n = len(words)
    continuation = len(raw) - len(text)
    word_chars = len(raw.translate(None, _SPACES)) - continuation
    symbols = len(raw) - len(raw.translate(None, _SYMBOLS))
    lines = raw.split(b"\n")
    with_words = [x for x in lines if x.strip()]
    repeated = repeated_window_words(words)
    base_failed = n < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * n
    menus = menu_lines(lines)
    failed = [k in menus or line_failure(x) is not None for k, x in enumerate(lines)]
    lost = sum(len(x.split()) for x, bad in zip(lines, failed) if bad)
    clean = b"\n".join(x for x, bad in zip(lines, failed) if not bad).decode("utf-8", "surrogatepass") if lost else text
    kept = not base_failed and 100 * lost <= max_lost_percent * n
    return n, word_chars, symbols, len(with_words) - len(set(with_words)), repeated, base_failed, kept, lost, clean


def clean_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_lost_percent: int = MAX_LOST_PERCENT,
    carry_row: bool = False,
) -> DataFrame:
    """One row per document: ``id_col``, the base statistics, ``base_failed``, ``kept``,
    ``lost_words`` (words in removed lines) and ``clean_text`` (the lines that passed).

    Runs in one pass without a shuffle.  Repeated rows each get a result.  With ``carry_row`` the
    rest of the input row comes along as the struct ``row``; otherwise other columns are not read.
    """
    read = docs.select(id_col, text_col, *([F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col]).alias("row")] if carry_row else []))
    given = [c for c in read.columns if c != text_col]
    schema = ", ".join(f"`{c}` {read.schema[c].dataType.simpleString()}" for c in given)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [judge(t, max_lost_percent) for t in batch.column(1).to_pylist()]
            columns = list(zip(*rows)) if rows else [()] * len(_COLUMNS)
            arrays = [pa.array(c, kind) for c, (_, kind) in zip(columns, _COLUMNS)]
            carried = [batch.column(0), *batch.columns[2:]]
            yield pa.RecordBatch.from_arrays([*carried, *arrays], [*given, *(n for n, _ in _COLUMNS)])

    return read.mapInArrow(run, f"{schema}, {_SCHEMA}")
