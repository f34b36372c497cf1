"""Resolve "not modified" WARC revisit records to their original responses.

A crawler that gets a 304 stores a WARC `revisit` record without a payload. If the validators match,
its payload comes from the latest earlier full response for the same URL, and its headers are that
response's headers updated with its own (RFC 9111, sections 3.2 and 4.3.4).

The as-of join uses only keys and dates, and runs as a scan that splits heavily crawled URLs into
blocks to handle skew. Payloads are shuffled once, in the final join.
"""

from pyspark.sql import DataFrame

from lotflow.functions.columns import with_columns, literal, named_columns, union_all
from lotflow.operators.groups import Groups, pin_keys
from lotflow.operators.scans import last_before, scan
from lotflow.sources.scratch import materialize, materialize_with_cleanup

# Headers that a 304 must not update: hop-by-hop headers and those describing the stored payload.
_NON_UPDATABLE_HEADERS = (
    *(
        "connection",
        "keep-alive",
        "proxy-authenticate",
        "proxy-authentication-info",
        "proxy-authorization",
    ),
    *("proxy-connection", "te", "trailer", "transfer-encoding", "upgrade"),
    *(
        "content-encoding",
        "content-length",
        "content-md5",
        "content-range",
        "content-type",
    ),
)

# Approximate maximum number of revisits that one task joins to the same payload.
_REVISITS_PER_SALT = 250

_HEADER_TERMINATOR = "X'0D0A0D0A'"

# Generic URL syntax. Captures scheme, host, port, path and query, but not userinfo or fragment.
_URL_PATTERN = r"(?s)^<?([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#]*@)?([^/?#>]*?)\.?(?::(\d*))?(/[^?#]*?)?(?:\?([^#]*?))?(?:#.*)?>?$"

# Percent-encoded unreserved characters: `-`, `.`, digits, letters, `_` and `~`.
_UNRESERVED_ESCAPE_PATTERN = "(?i)^%(2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)"

# Query parameters used only for referral tracking.
_TRACKING_PARAM_PATTERN = "(?i)^(utm_[a-z]+|gclid|fbclid)(=|$)"


def parse_records(raw_df: DataFrame, record_col: str = "record") -> DataFrame:
    """Parse one uncompressed WARC record per row from the binary column `record_col`.

    Returns `record_id`, `warc_type`, `target_uri`, `warc_date`, `profile`, `truncated`, and the HTTP
    message's `status`, `headers` (an array of `name` and `value`) and `payload`. In a null, truncated
    or malformed record, missing fields are null and missing headers are an empty array. Dates must
    include a time zone.
    """

    def header_text(message: str) -> str:
        return f"make_valid_utf8(string(substring({message}, 1, cut - 1)))"

    def with_header_end(df: DataFrame, message: str) -> DataFrame:
        # Latin-1 maps each byte to one character, so the result is a byte position.
        header_end = rf"position('\r\n\r\n', decode({message} || {_HEADER_TERMINATOR}, 'ISO-8859-1'))"
        # Use a generator to evaluate this once; the optimizer would inline a plain column into every filter.
        return df.selectExpr("*", f"explode(array({header_end})) AS cut")

    def warc_field(name: str) -> str:
        return f"nullif(trim(regexp_extract(warc_head, {literal(f'(?im)^{name}:(.*)$')})), '')"

    records = with_header_end(raw_df.selectExpr(f"{record_col} AS record"), "record")
    records = records.selectExpr(
        f"{header_text('record')} AS warc_head", "substring(record, cut + 4) AS rest"
    )
    records = with_columns(
        records,
        size=f"coalesce(try_cast({warc_field('Content-Length')} AS int), length(rest))",
    )
    messages = with_header_end(
        with_columns(records, block="substring(rest, 1, size)").drop("rest"), "block"
    )
    lines = rf"slice(split(regexp_replace({header_text('block')}, '\r\n[ \t]+', ' '), '\r\n'), 2, {2**30})"
    name = "substring_index(line, ':', 1)"
    value = "substring(line, position(':', line) + 1)"
    header = f"struct(trim({name}) AS name, trim({value}) AS value)"
    date = rf"regexp_extract({warc_field('WARC-Date')}, '^\\d{{4}}-.*(Z|[+-]\\d\\d:\\d\\d)$', 0)"
    return messages.selectExpr(
        f"{warc_field('WARC-Record-ID')} AS record_id",
        f"lower({warc_field('WARC-Type')}) AS warc_type",
        f"{warc_field('WARC-Target-URI')} AS target_uri",
        f"try_cast({date} AS timestamp) AS warc_date",
        f"{warc_field('WARC-Profile')} AS profile",
        f"{warc_field('WARC-Truncated')} IS NOT NULL OR length(block) < size AS truncated",
        rf"try_cast(regexp_extract({header_text('block')}, '^HTTP/\\S+ +(\\d{{3}})') AS int) AS status",
        f"coalesce(transform(filter({lines}, line -> line LIKE '_%:%'), line -> {header}), array()) AS headers",
        "substring(block, cut + 4) AS payload",
    )


def canonical_url(url: str) -> str:
    """Build a SQL expression that canonicalises the SQL expression `url`, yielding null for an invalid URL.

    Lower-cases the scheme and host and sorts the query parameters. Drops userinfo, default ports,
    tracking parameters and the fragment. Normalises percent-encoding and dot segments (`.` and `..`)
    per RFC 3986, section 6.2.2.
    """
    scheme, host, port, path, query = (
        f"regexp_extract(trim({url}), {literal(_URL_PATTERN)}, {group})"
        for group in range(1, 6)
    )
    path = _remove_dot_segments(_normalise_percent_encoding(path))
    query = _normalise_percent_encoding(query)
    is_default_port = (
        f"{port} = '' OR lower({scheme}) || {port} IN ('http80', 'https443')"
    )
    params = f"filter(split({query}, '&'), parameter -> parameter <> '' AND parameter NOT RLIKE {literal(_TRACKING_PARAM_PATTERN)})"
    return (
        f"lower({scheme} || '://' || nullif({host}, '')) || IF({is_default_port}, '', ':' || {port})"
        f" || coalesce(nullif({path}, ''), '/') || coalesce('?' || nullif(array_join(array_sort({params}), '&'), ''), '')"
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Match each not-modified revisit to its original response. `records` has the `parse_records` schema.

    Returns one row per revisit with its `record_id`, canonical `url` and `warc_date`; the `original_id` and
    `original_date` of the latest strictly earlier full response (status 200, not truncated); and an `outcome`:

    * `resolved`: the validators match. The merged `headers` and the `payload` are null for all other outcomes.
    * `validator_mismatch`: the ETags differ or, if either record has no ETag, `Last-Modified` differs.
    * `unvalidated`: the two records have no validator in common.
    * `no_earlier_response`: the URL has no earlier full response.
    * `unplaced`: the revisit's URL or date is missing or invalid.

    Ties between responses with the same timestamp go to the highest id. Duplicate revisits each produce
    a row, while duplicate responses are deduplicated. Null headers are treated as empty, payloads pass
    through unchanged even if null or empty, other columns are ignored, and empty input returns no rows.
    """
    is_full = "warc_type = 'response' AND status = 200 AND truncated IS NOT TRUE"
    is_revisit = "warc_type = 'revisit' AND profile LIKE '%/server-not-modified'"
    capture_key = "struct(record_id, xxhash64(target_uri, warc_date, headers, payload))"
    normalised = records.selectExpr(
        "record_id",
        "warc_date",
        "coalesce(headers, array()) AS headers",
        "payload",
        f"{canonical_url('target_uri')} AS url",
        f"CASE WHEN {is_full} THEN true WHEN {is_revisit} THEN false END AS is_full",
        f"CAST({capture_key} AS struct<record_id: string, digest: bigint>) AS capture",
    )

    def match_revisits() -> DataFrame:
        metadata = materialize(normalised.drop("payload"))
        valid = metadata.filter(
            "url IS NOT NULL AND warc_date IS NOT NULL AND is_full IS NOT NULL"
        )
        latest_response = last_before(
            "IF(is_full, struct(capture, warc_date, headers), NULL)"
        )
        # Revisits sort before responses with the same timestamp, so they match only strictly earlier responses.
        scanned = scan(
            Groups.of(valid, ["url"]),
            ["warc_date", "is_full", "capture"],
            original=latest_response,
        ).rows()
        invalid = metadata.filter("url IS NULL OR warc_date IS NULL")
        revisits = scanned.unionByName(invalid, allowMissingColumns=True).filter(
            "NOT is_full"
        )
        return with_columns(revisits, outcome=_outcome()).selectExpr(
            "record_id",
            "url",
            "warc_date",
            "original.capture.record_id AS original_id",
            "original.warc_date AS original_date",
            "outcome",
            f"IF(outcome = 'resolved', {_merged_headers()}, NULL) AS headers",
            "IF(outcome = 'resolved', original.capture, NULL) AS capture",
        )

    # Use a generator instead of a filter: predicate pushdown would cause each record to be parsed twice.
    payloads = normalised.selectExpr(
        "inline(filter(array(struct(capture, payload)), kept -> is_full))"
    )
    return _join_payloads(
        materialize_with_cleanup(records.sparkSession, match_revisits), payloads
    )


def _normalise_percent_encoding(text: str) -> str:
    """Build SQL that decodes percent-encoded unreserved characters and upper-cases the remaining escapes."""
    normalised = f"""CASE
        WHEN piece RLIKE '{_UNRESERVED_ESCAPE_PATTERN}' THEN string(unhex(substring(piece, 2, 2))) || substring(piece, 4)
        WHEN piece RLIKE '^%[0-9A-Fa-f]{{2}}' THEN upper(left(piece, 3)) || substring(piece, 4)
        ELSE piece
    END"""
    return f"array_join(transform(split({text}, '(?=%)'), piece -> {normalised}), '')"


def _remove_dot_segments(path: str) -> str:
    segments = "split(regexp_replace(path, '/[.][.]?$', '$0/'), '/')"
    parent = "slice(kept, 1, greatest(size(kept) - 1, 1))"
    step = f"CASE segment WHEN '.' THEN kept WHEN '..' THEN {parent} ELSE array_append(kept, segment) END"
    resolved = f"array_join(aggregate({segments}, CAST(array() AS array<string>), (kept, segment) -> {step}), '/')"
    return f"transform(array({path}), path -> IF(contains(path, '/.'), {resolved}, path))[0]"


def _join_payloads(revisits: DataFrame, payloads: DataFrame) -> DataFrame:
    """Replace each revisit's `capture` join key with the matching `payload`, salting skewed keys."""
    resolved = revisits.filter("capture IS NOT NULL")
    salt_counts = resolved.groupBy("capture").agg(
        *named_columns(parts=f"ceil(count(*) / {_REVISITS_PER_SALT})")
    )
    hot_keys = pin_keys(salt_counts.filter("parts > 1"))

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        with_parts = (
            with_columns(df, parts="1L")
            if hot_keys is None
            else df.join(hot_keys, "capture", "left").fillna({"parts": 1})
        )
        return with_columns(with_parts, salt=salt_expr).drop("parts")

    salted_revisits = add_salt(
        resolved, "pmod(xxhash64(record_id, warc_date, spark_partition_id()), parts)"
    )
    salted_payloads = add_salt(
        payloads, "explode(sequence(0, parts - 1))"
    ).dropDuplicates(["capture", "salt"])
    joined = salted_revisits.join(salted_payloads, ["capture", "salt"])
    return union_all([revisits.filter("capture IS NULL"), joined]).drop(
        "capture", "salt"
    )


def _get_header(headers: str, name: str) -> str:
    return f"nullif(trim(get(filter({headers}, header -> lower(header.name) = '{name}'), 0).value), '')"


def _outcome() -> str:
    etag = _get_header("headers", "etag")
    original_etag = _get_header("original.headers", "etag")
    # A strong ETag matches only the same strong ETag; a weak one matches any ETag with the same value.
    etags_match = f"{etag} IN ({original_etag}, 'W/' || {original_etag})"
    dates_match = f"{_get_header('headers', 'last-modified')} = {_get_header('original.headers', 'last-modified')}"
    return f"""CASE
        WHEN url IS NULL OR warc_date IS NULL THEN 'unplaced'
        WHEN original IS NULL THEN 'no_earlier_response'
        ELSE CASE coalesce({etags_match}, {dates_match})
            WHEN true THEN 'resolved' WHEN false THEN 'validator_mismatch' ELSE 'unvalidated' END
    END"""


def _merged_headers() -> str:
    connection = "array_join(filter(headers, header -> lower(header.name) = 'connection').value, ',')"
    excluded = rf"array({', '.join(map(literal, _NON_UPDATABLE_HEADERS))}) || split(lower(trim({connection})), '\\s*,\\s*')"
    updates = (
        f"filter(headers, field -> NOT array_contains({excluded}, lower(field.name)))"
    )
    is_replaced = f"exists({updates}, new -> lower(new.name) = lower(old.name))"
    return f"filter(original.headers, old -> NOT {is_replaced}) || {updates}"
