SELECT * EXCLUDE (verb)
FROM ${saving_requests}
WHERE verb = 'POST'
