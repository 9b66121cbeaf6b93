-- Graded sentiment per distinct call text.
SELECT DISTINCT call_id, transcript, score FROM labelled_calls
