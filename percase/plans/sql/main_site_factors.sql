-- What each main site's wages are multiplied by to include paid time off.
SELECT warehouse, factor::DOUBLE AS factor
FROM (VALUES ('LX', 1.08), ('WA', 1.11), ('JA', 1.09), ('ML', 1.10), ('SP', 1.06))
    factors(warehouse, factor)
