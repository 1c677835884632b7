SELECT response_id, requested_title, outcome FROM labelled_answers
