-- An expression: the dictionary's page for the column lemma.
'https://jisho.org/search/' || array_to_string(list_transform(
    regexp_extract_all(lemma, '(?s).'),
    lambda mark: if(regexp_matches(mark, '[-_.!~*''()]'), mark, url_encode(mark))), '')
