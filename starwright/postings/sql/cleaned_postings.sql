SELECT * EXCLUDE (as_written) FROM {{postings/postings_with_source}}
