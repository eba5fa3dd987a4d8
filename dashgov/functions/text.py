"""Text derivations: tags, display names, search keys and embed hosts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dashgov.schemas import DEFAULT_ENVIRONMENT


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing whitespace of any kind (tabs, line breaks, no-break and other
    Unicode spaces, not only blanks); NULL stays NULL."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def environment_tag(workspace_name: Column | str) -> Column:
    """Text inside the first ``[...]`` of a workspace name, case kept.

    ``[]`` gives the empty string; a name without a bracketed tag, or a NULL
    name, gives ``Unknown``. ``regexp_extract`` alone cannot tell ``[]`` from
    no match, so the first element of all matches is taken instead.
    """
    first = F.get(F.regexp_extract_all(_col(workspace_name), F.lit(r"\[(.*?)\]"), 1), 0)
    return F.coalesce(first, F.lit(DEFAULT_ENVIRONMENT))


def display_name(login: Column | str) -> Column:
    """Display name of a login, the key that ownership is matched on.

    With an ``@`` the local part is taken and ``.`` and ``_`` become spaces;
    without one the whole login is kept, separators included. Each maximal run
    of letters (any script) is then title-cased, so ``mary-jane.o'neil`` gives
    ``Mary-Jane O'Neil``. ``initcap`` alone would only capitalise after blanks.
    """
    login = _col(login)
    local = F.when(login.contains("@"),
                   F.translate(F.substring_index(login, "@", 1), "._", "  ")).otherwise(login)
    runs = F.regexp_extract_all(local, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    return F.when(login.isNull(), F.lit(None).cast("string")).otherwise(
        F.array_join(F.transform(runs, lambda r: F.initcap(r)), ""))


def name_key(app_name: Column | str) -> Column:
    """Normalised dashboard name: Unicode lower case, trimmed, inner whitespace runs as one blank.

    NULL or blank names give NULL so that they never group together.
    """
    k = F.regexp_replace(strip_whitespace(F.lower(_col(app_name))), r"(?U)\s+", " ")
    return F.when(k == "", F.lit(None).cast("string")).otherwise(k)


def normalise_tag(tag: Column | str) -> Column:
    """Tag key: lower case with surrounding whitespace removed; blank gives NULL."""
    k = strip_whitespace(F.lower(_col(tag)))
    return F.when(k == "", F.lit(None).cast("string")).otherwise(k)


_URL = r"(?i)(https?)://([^/\"? ]*)"


def embed_host(iframe_code: Column | str) -> Column:
    """Lower-cased host of the first ``http://`` or ``https://`` URL in a snippet, else NULL."""
    c = _col(iframe_code)
    found = F.regexp_like(c, F.lit(_URL))
    return F.when(found, F.lower(F.regexp_extract(c, _URL, 2)))


def embed_scheme_is_insecure(iframe_code: Column | str) -> Column:
    """True when the first URL of a snippet uses plain ``http://``; NULL without a URL."""
    c = _col(iframe_code)
    found = F.regexp_like(c, F.lit(_URL))
    return F.when(found, F.lower(F.regexp_extract(c, _URL, 1)) == "http")
