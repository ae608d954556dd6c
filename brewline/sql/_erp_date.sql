-- fragment: ERP date text {x} to a date; first of yyyyMMdd, dd.MM.yyyy, yyyy-MM-dd that is valid
coalesce(
  CASE WHEN regexp_full_match({x}, '[0-9]{8}') THEN try_strptime({x}, '%Y%m%d')::DATE END,
  CASE WHEN regexp_full_match({x}, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}') THEN try_strptime({x}, '%d.%m.%Y')::DATE END,
  CASE WHEN regexp_full_match({x}, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime({x}, '%Y-%m-%d')::DATE END)
