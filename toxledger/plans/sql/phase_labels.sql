-- The label of every phase code.
SELECT unnest(codes) AS code, label, progress
FROM (VALUES
    (1, 'Early I', ['EARLY_PHASE1', 'Early Phase 1']),
    (2, 'I', ['PHASE1', 'Phase 1']),
    (3, 'I/II', ['PHASE1/PHASE2', 'Phase 1/Phase 2']),
    (4, 'II', ['PHASE2', 'Phase 2']),
    (5, 'II/III', ['PHASE2/PHASE3', 'Phase 2/Phase 3']),
    (6, 'III', ['PHASE3', 'Phase 3']),
    (7, 'IV', ['PHASE4', 'Phase 4'])
) AS phases(progress, label, codes)
