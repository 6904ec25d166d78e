-- The number in the enclosing query's `age_text`, if it is a decimal one.
CASE WHEN regexp_full_match(age_text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
     THEN coalesce(try_cast(age_text AS FLOAT), 'infinity'::FLOAT) END
