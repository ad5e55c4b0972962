SELECT * FROM (VALUES
    ('competitorA', 'competitorB', 'chain'),
    ('competitorB', 'competitorA', 'chain')
) t(competitor, peer, chain)
