WITH RECURSIVE companies AS (
    SELECT company, lower(company) AS name, count(*) AS jobs
    FROM {{postings/cleaned_postings}}
    WHERE company IS NOT NULL
    GROUP BY company
), near AS MATERIALIZED (
-- levenshtein counts bytes, of which one character has at most four.
    SELECT a.company AS one, b.company AS other, a.name AS x, b.name AS y
    FROM companies a JOIN companies b ON abs(length(a.name) - length(b.name)) <= 1 AND levenshtein(a.name, b.name) <= 4
), links AS (
    SELECT DISTINCT one, other
    FROM (SELECT *, unnest(range(length(x) + 1)) AS i FROM near)
    WHERE left(x, i) = left(y, i) AND (x[i + 2:] = y[i + 2:] OR x[i + 1:] = y[i + 2:] OR x[i + 2:] = y[i + 1:])
), reached (company, member) AS (
    SELECT company, company FROM companies
    UNION
    SELECT company, other FROM reached JOIN links ON one = member
)
SELECT own.company, own.jobs, first(peer.company ORDER BY peer.jobs DESC, peer.company) AS canonical,
    count(*) AS spellings, sum(peer.jobs)::BIGINT AS group_jobs
FROM companies own JOIN reached USING (company) JOIN companies peer ON peer.company = reached.member
GROUP BY own.company, own.jobs
