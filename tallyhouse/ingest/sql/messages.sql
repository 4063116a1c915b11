-- Each inbound message once, with its body as JSON if that is one whole object.
SELECT *, CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN try_cast(body AS JSON) END AS doc
FROM (SELECT DISTINCT * FROM inbound_messages)
