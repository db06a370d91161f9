SELECT DISTINCT * FROM lookup_responses
