SELECT * EXCLUDE (outcome) FROM ($stored_cases) WHERE outcome = 'matched'
