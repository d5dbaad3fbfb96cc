-- Telemetry values with a thousands suffix parsed into numbers.
SELECT factory, _time, _field, _value,
       CASE WHEN regexp_matches(_value, '[Kk]') THEN
              CASE WHEN regexp_matches(regexp_replace(_value, '[Kk ]', '', 'g'), '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$')
                   THEN TRY_CAST(trim(regexp_replace(_value, '[Kk ]', '', 'g')) AS DOUBLE) * 1000 END
            WHEN regexp_matches(_value, '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$')
              THEN TRY_CAST(trim(_value) AS DOUBLE) END AS number
FROM telemetry WHERE _measurement = 'InjMoldNet2' AND _field <> 'idx'
