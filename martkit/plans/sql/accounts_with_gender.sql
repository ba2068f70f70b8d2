-- Gender guess from surname and patronymic endings.
SELECT account_id, user_id, full_name,
       CASE WHEN full_name IS NULL OR len(string_split(full_name, ' ')) < 3 THEN NULL
            WHEN (suffix(string_split(full_name, ' ')[1], 'ов') OR suffix(string_split(full_name, ' ')[1], 'ев'))
             AND (suffix(string_split(full_name, ' ')[3], 'ич') OR suffix(string_split(full_name, ' ')[3], 'ыч'))
            THEN 'm' ELSE 'w' END AS gender
FROM accounts
