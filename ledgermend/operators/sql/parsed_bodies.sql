-- Each call once, with its body as doc if that is JSON.
SELECT *, {{strict_json}} AS doc
FROM (SELECT DISTINCT *, response_body AS json_source FROM post_response)
