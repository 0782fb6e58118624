-- Whether the column approval_answer approves a run.
coalesce(regexp_replace(approval_answer, {{outer_white_space}}, '', 'g') IN ('y', 'Y'), false)
