SELECT manifest_id, if(json_valid(body), body, NULL)::JSON AS body FROM manifests
