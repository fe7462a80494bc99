-- A struct of the month_first and the day_first reading.
list_transform(
    list_transform(
        [regexp_extract(
            {{functions/strip $value}},
            '^(\d+-\d+-\d+|\d+/\d+/\d+)(?:[ T](\d\d?):([0-5]\d)(?::([0-5]\d)(?:\.\d+)?)?(?: ([AaPp])[Mm])?)?$',
            ['day', 'hh', 'mm', 'ss', 'half']
        )],
        lambda part: {
            ymd: CASE WHEN regexp_full_match(part.day, '\d{4}\D\d\d?\D\d\d?')
                THEN try_strptime(replace(part.day, '/', '-'), '%Y-%m-%d') END,
            mdy: CASE WHEN regexp_full_match(part.day, '\d\d?\D\d\d?\D\d{4}')
                THEN try_strptime(replace(part.day, '/', '-'), '%m-%d-%Y') END,
            dmy: CASE WHEN regexp_full_match(part.day, '\d\d?\D\d\d?\D\d{4}')
                THEN try_strptime(replace(part.day, '/', '-'), '%d-%m-%Y') END,
            clock: to_seconds(('0' || part.ss)::INT + 60 * ('0' || part.mm)::INT + 3600 * CASE
                WHEN part.half = '' AND ('0' || part.hh)::INT <= 23 THEN ('0' || part.hh)::INT
                WHEN part.half <> '' AND ('0' || part.hh)::INT BETWEEN 1 AND 12
                    THEN ('0' || part.hh)::INT % 12 + CASE lower(part.half) WHEN 'p' THEN 12 ELSE 0 END
            END)
        }
    ),
    lambda found: CASE WHEN year(coalesce(found.ymd, found.mdy, found.dmy)) BETWEEN 1678 AND 2261 THEN {
        month_first: coalesce(found.ymd, found.mdy, found.dmy) + found.clock,
        day_first: coalesce(found.ymd, found.dmy, found.mdy) + found.clock
    } END
)[1]
