-- The accepted spellings of the boroughs.
SELECT unnest(['Bronx', 'Brooklyn', 'EWR', 'Manhattan', 'Queens', 'Staten Island', 'Unknown'])
