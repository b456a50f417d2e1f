-- Strict ISO-8601 date-time with a required offset, as a UTC timestamp.
CASE WHEN regexp_full_match(@arg@, '(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?(Z|[+-]\d{2}:\d{2})')
THEN try_cast(
  regexp_extract(@arg@, '^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?(Z|[+-]\d{2}:\d{2})$', 1) || 'T' ||
  regexp_extract(@arg@, '^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?(Z|[+-]\d{2}:\d{2})$', 2) || ':' ||
  coalesce(nullif(regexp_extract(@arg@, '^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?(Z|[+-]\d{2}:\d{2})$', 3), ''), '00') || '.' ||
  rpad(left(regexp_extract(@arg@, '^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?(Z|[+-]\d{2}:\d{2})$', 4), 6), 6, '0') ||
  regexp_extract(@arg@, '^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?(Z|[+-]\d{2}:\d{2})$', 5)
  AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
END
